"""Document operators against brute-force versions on small made-up texts."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies
from tessera.llm.license_scan import NOTICES, scan_licenses
from tessera.llm.near_duplicates import alike, link_near_duplicates
from tessera.llm.packing import balance, pack_documents
from tessera.llm.quality_rules import judge_quality
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.sharding import assign_shards
from tessera.llm.subword_pieces import decode_pieces, encode_pieces

BREAK = " \t\n\v\f\r"


def words_of(text):
    return (text or "").encode().split()


def texts(corpus):
    return {row["doc_id"]: row["text"] for row in corpus.collect()}


def test_packing_holds_every_token_once(corpus):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(corpus, "doc_id", "text", os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    for key, text in texts(corpus).items():
        own = pieces[pieces.key == key].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]]
        assert window.length.sum() <= 2048


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 513, 400)
    loads = np.bincount(balance(sizes, 2048), weights=sizes)
    assert loads.sum() == sizes.sum() and loads.max() <= 2048 and loads.min() > 1800
    assert balance(np.array([2048, 2048, 1]), 2048).max() == 2


def shingles(text):
    words = words_of((text or "").translate({code: code + 32 for code in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(corpus):
    sets = {key: shingles(text) for key, text in texts(corpus).items()}
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {row["key"]: row for row in link_near_duplicates(corpus, "doc_id", "text").collect()}
    assert {key: (row["n_shingles"], row["component"], row["kept"]) for key, row in found.items()} == {
        key: (len(sets[key]), group[key], group[key] == key) for key in sets
    }


@pytest.mark.parametrize("percent", [80, 85])
def test_many_variants_of_one_template_match_brute_force(spark, prose, percent):
    # Made-up variants: every text changes two words of one template, so only some pairs are alike enough.
    template, pick = prose(150, 7).split(" "), np.random.default_rng(5)
    rows = []
    for key in range(400):
        words = list(template)
        for at in pick.choice(150, 2, replace=False).tolist():
            words[at] = f"changed{pick.integers(3)}"
        rows.append((key, " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", percent)
    assert {row["key"]: row["component"] for row in found.collect()} == dict(enumerate(group))


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark, prose):
    # Made-up texts of 100 words; one changed word in each half leaves 86 of 106 shingles in common.
    words = prose(100, 11).split(" ")
    near = [*words[:30], "changed", *words[31:70], "changed", *words[71:]]
    assert 80 <= 100 * len(shingles(" ".join(words)) & shingles(" ".join(near))) / len(shingles(" ".join(words)) | shingles(" ".join(near))) < 85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, prose(100, 12))], "doc_id long, text string")
    assert sorted(row["doc_id"] for row in keep_one_of_near_copies(spark, docs, "").collect()) == [1, 3]


def test_sets_are_compared_all_with_all():
    sets = [set(range(10)), set(range(9)), set(range(100, 9000)), set(range(100, 8000)), {5}]
    flat = np.array([one for own in sets for one in sorted(own)], dtype=np.uint64)
    expected = [[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    assert alike(flat, np.array([len(own) for own in sets]), 85).tolist() == expected


def test_repeated_passages_match_brute_force(corpus):
    given = texts(corpus)
    first, expected = {}, {}
    for key in sorted(given):
        words = words_of(given[key])
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), key)
    for key, text in given.items():
        words = words_of(text)
        gone = {at + i for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < key for i in range(50)}
        expected[key] = (len(words), len(gone), [word for at, word in enumerate(words) if at not in gone])
    wide = corpus.withColumns({"n_words": F.lit("old"), "key": F.lit(1)})
    cut = remove_repeated_passages(wide, "doc_id", "text").collect()
    assert {row["doc_id"]: (row["n_words"], row["n_removed"], words_of(row["text"])) for row in cut} == expected
    assert {row["doc_id"]: row["text"] for row in cut if not row["n_removed"]}.items() <= given.items()


def test_quality_measures_match_brute_force(corpus):
    rows = {row["doc_id"]: row for row in judge_quality(corpus).collect()}
    for key, text in texts(corpus).items():
        words = [word.decode() for word in words_of(text)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(BREAK)]
        measures = rows[key]["measures"]
        assert (measures["n_words"], measures["word_chars"], measures["n_symbols"], measures["n_dup_lines"], measures["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert rows[key]["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert not rows[11]["kept"] and not rows[12]["kept"]


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("id"), F.lit("x").alias("slot"), F.lit("mine").alias("__from"), F.lit("mine").alias("__row"))
    placed = assign_shards(rows, "id", shards=8).toPandas()
    assert set(placed["__from"]) == set(placed["__row"]) == {"mine"}
    assert sorted(placed.groupby("shard").size()) == [125] * 5 + [126] * 3
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_pieces_equal_the_model_and_decode_back(corpus):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(corpus, "text", path, restored="restored")
    given = texts(corpus)
    for row in decode_pieces(encoded, "pieces", path, "decoded").collect():
        assert row["decoded"] == row["text"] == given[row["doc_id"]]
        assert row["pieces"] == (None if row["text"] is None else model.encode(row["text"]))


def test_license_notices_are_found_in_long_texts(spark, prose):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [
        (0, prose(300, 1) + "\n" + notice + "\n" + prose(300, 2)), (1, "Released under the MIT License."), (2, prose(500, 3)),
        (3, "licensed under the general terms of our shop"), (4, None), (5, ""),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), "text")
    assert {row["doc_id"]: [one["license"] for one in row["licenses"]] for row in found.collect()} == {
        0: ["GPL-3.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: []
    }
    assert found.where(F.size("licenses") > 0).count() == 2


def test_related_licenses_are_told_apart(spark, prose):
    rows = [(i, f"{prose(40, i)}\n{notice}\n{prose(40, i + 99)}", name) for i, (name, notice) in enumerate(NOTICES)]
    second, third = [notice for name, notice in NOTICES if name in ("GPL-2.0", "GPL-3.0")][-2:]
    rows.append((-1, f"{second}\n{prose(40, 5)}\n{third}", "GPL-2.0 GPL-3.0"))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, license string"), "text").collect()
    assert [" ".join(one["license"] for one in row["licenses"]) for row in found] == [row["license"] for row in found]


@pytest.mark.parametrize("apply", [
    lambda d: pack_documents(d, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
    lambda d: link_near_duplicates(d, "doc_id", "text"),
    lambda d: remove_repeated_passages(d, "doc_id", "text"),
    lambda d: judge_quality(d),
    lambda d: assign_shards(d, "doc_id"),
    lambda d: scan_licenses(d, "text"),
])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_versions_under_one_key_are_cut_by_their_own_words(spark, prose):
    passage, own = prose(60, 21), prose(200, 22)
    rows = [(1, passage), (2, own + " " + passage), (2, passage + " short"), (2, "tiny"), (2, None), (3, own)]
    cut = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((row["doc_id"], row["n_words"], row["n_removed"]) for row in cut) == [
        (1, 60, 0), (2, 0, 0), (2, 1, 0), (2, 61, 60), (2, 260, 60), (3, 200, 200)]


def test_rows_without_a_key_stay(spark, prose):
    text = prose(100, 9)
    rows = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    linked = link_near_duplicates(rows, "doc_id", "text").collect()
    assert sorted((row["key"] or 0, row["kept"]) for row in linked if row["key"]) == [(1, True), (2, False), (2, False)]
    cut = remove_repeated_passages(rows, "doc_id", "text").collect()
    assert sorted((row["doc_id"] or 0, row["n_removed"]) for row in cut) == [(0, 0), (1, 0), (2, 100), (2, 100)]
    digests = {hashlib.sha256((row["text"] or "").encode()).hexdigest() for row in cut}
    assert len(digests) == 2
