"""Text operators against brute force, other libraries' results and held-out
labels, with null, empty, long and repeated texts and clashing column names."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlab.llm import bpe, language, lines, ngram_lm, packing, quality, simhash
from barlab.llm.common import tokenizer_file

# Invented texts.
ODD = ["", None, " ", "\n\n", "one", "Two  words ", "x" * 3000, "a b c d e\n" * 40, "naïve café ÀÉ\tß İx ΑΣ 日本語 🙂 ½ ² x_y it's he'll", "a  b \n c\n  d e"]
SCHEMA = "doc_id long, text string, line string, score int, `row` string"


def documents(spark, texts):
    """One row per text, the first one twice, with columns that operators might
    use themselves."""
    rows = [(i, t, "other", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def sentences(n, seed=1):
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "ze") for b in ("lar", "nes", "pi", "qua")]
    return [" ".join(pick.choice(words) for _ in range(pick.randint(4, 14))) for _ in range(n)]


def test_byte_pairs_match_the_library_and_decode(spark):
    path = tokenizer_file(bpe.RANKS_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + sentences(20) + ["abc" * 1000, "<|endoftext|>"]
    vocabulary = bpe.read_vocabulary(spark, path)
    ids = documents(spark, texts).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    got = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("raw")).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.raw) == text.encode()


def test_word_ids_match_the_library():
    path = tokenizer_file(packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    known = packing.WordIds(open(path).read())
    for text in filter(None, ODD):
        got = b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))
        assert np.frombuffer(got, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_as_good_as_one_by_one(spark):
    pick = random.Random(3)
    lengths = [pick.choice([1, 2, 3, 7, 20, 33, 33, 33, 50, 64]) for _ in range(500)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, size string")
    rows = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - n)
    assert max(filled.values()) <= 64 and len(filled) == len(rooms)


def test_long_documents_are_cut_and_empty_ones_kept(spark):
    got = packing.pack_table(documents(spark, ["", None, "a b " * 60]), tokenizer_file(packing.TOKENIZER_FILE), 50).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in got) == [(0, 0, 0, 1), (0, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 50), (2, 1, 50, 50), (2, 2, 100, 21)]


def test_near_duplicate_groups_match_brute_force(spark):
    # Fingerprints are given, as chains of near ones are rare in short texts.
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(pick.choice(prints) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "first long, print long")
    got = {(r.a, r.b) for r in simhash.linked_pairs(table).collect()}
    assert got == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3}


def test_simhash_groups_and_representatives(spark):
    texts = ODD + ["One", "same text here again", "same text here again"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert rows[4].component_id == rows[10].component_id == 4 and rows[12].component_id == 11
    assert {rows[i].fingerprint for i in (0, 1, 2, 3)} == {"0" * 16} and rows[1].component_id == 0
    assert rows[4].fingerprint == f"{xxhash.xxh64_intdigest('one', 42):016x}"
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}


def test_repeated_lines_match_brute_force(spark):
    base = sentences(60)
    changed = [" ".join(w for w in s.split()[1:]) for s in base[:30]]
    texts = ["\n".join(base[i : i + 4]) for i in range(0, 60, 4)] + ["\n".join(changed)] + ODD
    seen, want = [], {}
    for i, text in enumerate(texts):
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if words:
                if any(len(words & s) / len(words | s) >= 0.8 - 1e-9 for s in seen):
                    gone.append(k)
                seen.append(words)
        want[i] = (gone, None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))
    got = lines.without_repeated_lines(documents(spark, texts)).select("row.*", "removed", F.col("text").alias("rest")).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.removed, r.rest) for r in got} == want


def test_similar_lines_are_not_listed_in_pairs(spark):
    """Each of 300 made-up lines matches those around it, but not the first ones."""
    texts = [" ".join(f"w{n}" for n in range(k // 10, k // 10 + 20)) + f" own{k}" for k in range(300)]
    docs = documents(spark, texts)
    first = lines.word_sets(docs, 0.8).withColumn("id", F.col("doc"))
    postings = first.select("size", "left", "right", "id", F.posexplode("prefix").alias("at", "word"))
    later, earlier = lines.possible_matches(postings, 0.8)
    assert max(later.count(), earlier.count()) <= postings.count()
    assert {(r.doc, r.line) for r in lines.repeated_lines(docs).collect()} == {(r.doc_id, 0) for r in docs.collect()} - {(docs.agg(F.min("doc_id")).first()[0], 0)}


def test_backoff_scores_match_brute_force(spark):
    texts = sentences(12, 2) + sentences(4, 2) + ["", None, "never seen"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in ngram_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        counts = Counter()
        for j, other in rows:
            words = (other or "").split() if i != j else []
            counts.update(tuple(words[e - k : e]) for k in range(4) for e in range(max(k, 1), len(words) + 1))
        words, total = (text or "").split(), 0.0
        for e in range(1, len(words) + 1):
            for k in range(min(3, e), 0, -1):
                if counts[gram := tuple(words[e - k : e])]:
                    total += math.log(0.4 ** (3 - k) * counts[gram] / max(counts[gram], counts[gram[:-1]]))
                    break
            else:
                total += math.log(0.4**3 / (counts[()] + 1))
        assert got[i].n_words == len(words) and math.isclose(got[i].log_score, total, abs_tol=1e-9)


def test_language_and_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left")
    found = language.identify_documents(spark, folder).join(truth, "doc_id").filter("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    scored = quality.score_documents(spark, folder).join(truth, "doc_id").filter("held_out AND quality IS NOT NULL").toPandas()
    assert (scored.quality == scored.predicted).mean() > 0.9


def test_long_clean_texts_are_as_varied_and_good_as_short_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    good = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("quality = 1").toPandas()
    level = lambda text: int(np.flatnonzero(quality.gram_flags(text)[quality.LEVELS : 2 * quality.LEVELS])[0])
    long = []
    for _, texts in good.groupby("lang")["text"]:
        words = " ".join(texts).split()
        long.append(" ".join((words * (100_000 // len(words) + 1))[:100_000]))
        assert level(long[-1]) >= np.median([level(t) for t in texts if len(t.split()) >= 200]) - 1
    scores = documents(spark, long).select(quality.quality_score(F.col("text"), quality.model_from_folder(spark, folder))).collect()
    assert min(r[0] for r in scores) >= quality.ACCEPT_FROM


def test_classifiers_take_odd_texts_and_empty_training_data(spark):
    odd = documents(spark, ODD)
    none = language.learn_profiles(odd.limit(0).withColumn("lang", F.lit("en")))
    some = language.learn_profiles(odd.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")))
    assert {r[0] for r in odd.select(language.language_of(F.col("text"), none)["lang"]).collect()} == {"und"}
    got = {r.doc_id: r.lang for r in odd.select("doc_id", language.language_of(F.col("text"), some)["lang"].alias("lang")).collect()}
    assert [got[i] for i in range(5)] == ["und"] * 4 + ["en"]
    model = quality.train_quality_model(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in odd.select(quality.quality_score(F.col("text"), model)).collect()} == {0.5}


@pytest.mark.parametrize("operator", [simhash.near_duplicate_groups, lines.without_repeated_lines, ngram_lm.score_texts, lambda d: packing.pack_table(d, tokenizer_file(packing.TOKENIZER_FILE))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_round_trip_digests_agree_with_encoding_and_decoding(spark):
    """Made-up texts, one of them of 10 MB, in a single pass."""
    vocabulary = bpe.read_vocabulary(spark, tokenizer_file(bpe.RANKS_FILE))
    texts = ["Über Maß\n\n  und 12 Ziel", "", None, "x" * 3000, " ".join(f"word{i % 90_000}" for i in range(1_000_000))]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["found"] for r in table.select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("found")).collect()}
    ids = {r["doc_id"]: bytes(r["ids"]) for r in table.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids")).collect()}
    for i, text in enumerate(texts):
        assert got[i]["n_tokens"] == len(ids[i]) // 4 and got[i]["ids_sha256"] == hashlib.sha256(ids[i]).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
