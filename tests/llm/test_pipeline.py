"""The whole pipeline on made-up documents with copies, other languages and columns named like its own."""

import os

import corpus_pipeline

RUSSIAN = "Вчера вечером мы долго гуляли по старому городу и говорили о том как быстро меняются улицы дома люди привычки погода "
ENGLISH = "THE RIVER RUNS PAST OLD MILLS AND QUIET FIELDS WHERE CHILDREN ONCE PLAYED UNTIL IT WAS DARK "


def numbered(text, count):
    """Repeat a text with other words in between, so that no part of it repeats."""
    return " ".join(f"{word}{turn}" if at % 3 == 2 else word for turn in range(count) for at, word in enumerate(text.split()))


def documents(spark, prose):
    stop = "the of and to in is that it for was".split()

    def english(words, seed):
        return " ".join(word if i % 5 else stop[i // 5 % 10] for i, word in enumerate(prose(words, seed).split()))

    passage = english(70, 1)
    rows = [(1, numbered(RUSSIAN, 4), "ru"), (2, numbered(ENGLISH, 5), "en"), (3, english(200, 2), "en"), (4, english(200, 2), "en"),
            (5, english(150, 3) + "\n" + passage, "en"), (6, passage + "\n" + english(160, 4), None), (7, "word " * 90, "en"), (8, None, None), (9, "", "en"),
            (10, english(9000, 5), "en")]
    return spark.createDataFrame([(*row, -7, "mine", 5.5, "own") for row in rows],
                                 "doc_id long, text string, lang string, n_chars long, kept string, n_words double, measures string")


def test_stages_keep_clean_documents_and_foreign_columns(spark, prose):
    docs = documents(spark, prose)
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        rows = result.collect()
        assert all((row["kept"], row["n_words"], row["measures"]) == ("mine", 5.5, "own") for row in rows)
        left.append({row["doc_id"]: row for row in rows})
        docs = spark.createDataFrame(rows, docs.schema)
    assert [sorted(rows) for rows in left] == [[1, 2, 3, 4, 5, 6, 10], [1, 2, 3, 5, 6, 10], [1, 2, 3, 5, 6, 10]]
    cut, whole = left[2][6]["text"], left[1][6]["text"]
    assert len(whole.split()) - len(cut.split()) == 70 and whole.endswith(cut.strip()) and left[2][6]["n_chars"] == len(cut)


def test_packed_pieces_cover_the_texts_that_are_left(spark, prose, scratch_dir):
    documents(spark, prose).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert set(packed["doc_id"]) == {1, 2, 3, 5, 6, 10} and os.environ["TOKENIZER_DIR"]
    assert (packed.groupby("doc_id")["length"].sum() == packed.groupby("doc_id")["doc_tokens"].first()).all()
    documents(spark, prose).limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
