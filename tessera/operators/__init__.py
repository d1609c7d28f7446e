"""DataFrame -> DataFrame operators. They stay lazy and collect only scalars."""
