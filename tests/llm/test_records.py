"""Dataset manifest, token files and conversation repair on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiweave.llm import conversation_repair as repair
from epiweave.llm import dataset_manifest, token_files

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, node string"


def _documents(n):
    r = random.Random(n)
    rows = [(i, r.choice(["", "é ü", "some words", None]), r.choice(["en", "de", "é", None]), r.choice(["web", None]),
             r.choice([None, 3, 12]), "x", "y") for i in range(n)]
    return rows + rows[:2] + [(None, "no id", "en", "web", 1, None, None)] * 2


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _hash_tree(digests):
    """Root of a list of digests and, per place, the digests before and after it level by level."""
    below, paths = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(i, min(i + 2, len(digests))) for i in range(0, len(digests), 2)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(digests[run[0]:i]), "".join(digests[i + 1:run[-1] + 1])))
        digests, below = [_digest(*[digests[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize(("n", "digits"), [(0, 8), (1, 8), (40, 2), (700, 3)])
def test_manifest_equals_a_hash_tree_in_plain_python(spark, monkeypatch, n, digits):
    monkeypatch.setattr(dataset_manifest, "DIGITS", digits)
    rows = _documents(n) if n else []
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn(
        "received", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    got = [tuple(r) for r in dataset_manifest.manifest(documents, received={"n_chars": "received"}).drop("path").collect()]

    def leaf(row, n_chars):
        values = (row[0], row[3], row[2], n_chars, row[1])
        return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    languages = defaultdict(list)
    for row in rows:
        received = row[4] + 1 if row[4] is not None and row[0] is not None and row[0] % 5 == 0 else row[4]
        languages[row[2]].append(((row[0] is not None, row[0] or 0), leaf(row, row[4]), leaf(row, received), row[0]))
    order = sorted(languages, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_hash_tree([leaf for _, leaf, _, _ in sorted(languages[name])]) for name in order]
    root, above = _hash_tree([subroot for subroot, _ in trees]) if trees else (None, [])
    want = []
    for name, (subroot, paths), top in zip(order, trees, above):
        for (_, leaf_, folded, doc_id), path in zip(sorted(languages[name]), paths):
            for before, after in path + top:
                folded = _digest(before, folded, after)
            proof = _digest(*[before + after for before, after in path + top])
            want.append((doc_id, leaf_, subroot, root, proof, folded, folded == root))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_token_files_give_back_every_token(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, r = Tokenizer.from_file(path), random.Random(3)
    texts = [None, "", " \n ", "one", "'s it's\x1cx\x85y　z"] + [
        " ".join(r.choice(["the", "Zürich", "中文", "x1!", "<|endoftext|>"]) for _ in range(r.randint(1, 60))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, "again")]
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    for by_word in (True, False):
        folder = str(tmp_path / str(by_word))
        token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), folder, vocabulary, 1, by_word)
        found = sorted((tuple(x) for x in token_files.read_index(spark, folder).collect()), key=lambda x: x[1])
        start, checks = 0, defaultdict(list)
        for doc_id, text in rows:
            ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            checks[doc_id].append((len(ids), zlib.crc32(ids.tobytes())))
        assert [x[0] for x in found] == sorted(doc_id for doc_id, _ in rows)
        for doc_id, begin, n, crc in found:
            assert begin == start and (n, crc) in checks[doc_id]
            start += n


def test_new_words_are_encoded_many_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read(), by_word=True)
    tokenizer, results = encoder.tokenizer, []

    class Counting:
        def encode_batch(self, lines, **options):
            results.extend(lines)
            return tokenizer.encode_batch(lines, **options)

        encode_batch_fast = encode_batch

    encoder.tokenizer = Counting()
    r = random.Random(4)
    # Odd words, made up for the test.
    odd = ["e\u0301", "\u0301x", "\u0130x", "it's", "<|endoftext|>", "a<|endoftext|>b", "x\x85y", "\u3000", "\u4e2d\u6587", "\U0001f600!", "\x00"]
    texts = [None, "", " \t"] + [" ".join(r.choice([*odd, f"w{r.random()}"]) for _ in range(200)) + "\n" for _ in range(50)]
    for _ in range(2):  # the second time, every word is known
        for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert len(results) < 10
    assert encoder.encode(pa.array(texts)[:0]) == []


def test_single_tokens_are_found_without_the_rest():
    r = np.random.default_rng(5)
    for largest in (1, 255, 256, 70_000, 2**32):
        ids = r.integers(0, largest, 1000, dtype=np.uint64).astype(np.uint32)
        levels = token_files.pack(ids)
        head = np.array([0, 0, 1, len(ids), (len(levels) + 2) // 4, 0], np.int64)
        data = token_files.MARK + b"".join(a.tobytes() for a in [head, np.array([9]), np.array([1000]), *levels])
        file = token_files.TokenFile(data)
        for i in (0, 63, 64, 999):
            assert file.tokens(np.array([i]))[0] == ids[i]
        assert (next(file.documents())[2] == ids).all()


def test_empty_tables_give_no_tokens_and_no_conversations(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), file.read(), 1)
    assert token_files.read_index(spark, str(tmp_path / "none")).count() == 0
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def _cheapest(codes):
    """Best (cost, audit) by the last letter so far, from the last turn back."""
    never = (1 << 50, "")

    def insert(best):
        for _ in range(4):
            for before in ("", "s", "u", "a"):
                cost, audit = best["a" if before == "u" else "u"]
                best[before] = min(best[before], (cost + 5, "I" + audit))
        return best

    best = insert({"": (0, ""), "a": (0, ""), "s": never, "u": never})
    for code in reversed(codes):
        row = {}
        for before in best:
            ways = [(best[before][0] + 2, "D" + best[before][1])]
            target = "a" if before == "u" else "u"
            for letter in (target, "s") if before == "" else (target,):
                if code != "-" and (letter != "s" or code in "sS"):
                    changed = code.lower() != letter
                    ways.append((best[letter][0] + changed + 5 * code.isupper(), "KR"[changed] + best[letter][1]))
            row[before] = min(ways)
        best = insert(row)
    return best[""]


@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_repairs_are_the_cheapest_and_first_in_order(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    r = random.Random(stretch)
    for _ in range(2000):
        codes = "".join(r.choice("suaxSUAX-uaua") for _ in range(r.randint(0, 9)))
        assert repair.repair(codes) == _cheapest(codes), codes


def test_conversations_with_odd_turns(spark):
    # Made-up turns with nulls, repeats, gaps and cut-off texts.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"), (1, 4, "assistant", "Hello. \n"),
            (2, None, "user", "cut off"), (2, 3, None, "What?"), (3, 1, "user", None), (None, 1, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("x"))
    named = spark.createDataFrame([(4,), (1,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(turns, named).collect()}
    none = _digest("")
    assert got == {
        1: (2, 0, 1, 0, 1, 2, "KKKD", _digest("system:Be kind.\nuser:Hi!\nassistant:Hello. \n")),
        2: (0, 0, 0, 1, 1, 4, "DD", none), 3: (0, 1, 0, 0, 0, 2, "D", none), 4: (0, 0, 0, 0, 0, 0, "", none),
        None: (0, 0, 0, 0, 0, 2, "D", none)}
    kept = repair.repaired_turns(turns).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in kept] == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n")]
