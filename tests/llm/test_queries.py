"""The columns that the corpus queries return, against plain Python. Texts and credentials are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken
import xxhash

from logetl.llm import byte_pairs, queries, toxicity

BLANK = "[\x20\x09-\x0d]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    words = ["Amber", "birch", "CEDAR", "été", "漢字", "#x|", "$", "delta;", "ember", "fjord", "grove", "heath", "inlet", "jetty"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    out = ["\n".join(line(rng.randint(0, 30)) for _ in range(rng.randint(1, 6))) for _ in range(80)]
    out += [out[0], out[0] + " end", out[1], None, "", None, " \t\n", "ember", "same line\nsame line\n\n", "a b c d e " * 12]
    out += ['Token: "abcdEFGH12" secret=short api_key = 123456789', "AKIA" + "Z9" * 8 + " AKIAX " + "0af3" * 9, line(6000)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def items(texts):
    long = [t for t in texts.values() if t and len(t.split()) > 40]
    cut = lambda t, a, b: " ".join(t.split()[a:b])
    return {1: cut(long[0], 3, 20), 2: cut(long[1], 0, 12).upper(), 3: "ember", 4: None, 5: "…", 6: "no such words " * 5, 10: cut(long[2], 5, 15)}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return [w for w in re.split(BLANK, text or "") if w]


def test_secret_counts(spark, folder, texts):
    assign = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = by_id(queries.find_document_secrets(spark, folder))
    for i, text in texts.items():
        counts = [sum(len(m) >= least for m in re.findall(p, text or "")) for p, least in ((assign, 8), ("AKIA[A-Z0-9]+", 16), ("[0-9a-f]+", 32))]
        assert [found[i]["n_assign"], found[i]["n_access"], found[i]["n_hex"]] == counts
    assert sum(r["n_assign"] for r in found.values()) == 2 and len(found) == len(texts)


def test_fingerprints_and_components(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = split(lowered(text))
        grams = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in texts}
    for _ in texts:
        root = {i: min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    found = by_id(queries.group_near_duplicates(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", root[i]) for i in texts}


def test_benchmark_passages(spark, folder, texts, items):
    word = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows = {}
    for item, text in items.items():
        words = re.findall(word, lowered(text))
        for j in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[j : j + 10]), set()).add(item)
    found = by_id(queries.find_benchmark_passages(spark, folder))
    for i, text in texts.items():
        words, hit, held = re.findall(word, lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                at = windows.get(tuple(words[j : j + size]))
                if at:
                    hit |= set(range(j, j + size))
                    held |= at
        digest = hashlib.sha256(",".join(sorted(map(str, held))).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(words), len(hit), len(held), digest, bool(hit))
    assert len(found) == len(texts)


def test_quality_counts(spark, folder, texts):
    found = by_id(queries.apply_quality_rules(spark, folder))
    for i, text in texts.items():
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        grams = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(grams)
        again = len({k for j, g in enumerate(grams) if often[g] > 1 for k in range(j, j + 5)})
        counts = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), again]
        r = found[i]
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == counts
        assert r["base_failed"] == (len(words) < 10 or 100 * again > 20 * len(words)) and not (r["base_failed"] and r["kept"])


def test_token_digests(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    found = by_id(queries.encode_documents(spark, folder))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in texts.items():
        ids = plain.encode_ordinary(text or "")
        assert tuple(found[i]) == (i, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))


def test_shards_are_even_and_slots_gapless(spark, folder, texts):
    found = by_id(queries.shard_documents(spark, folder))
    slots = {}
    for i, r in found.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) == set(range(queries.SHARDS)) and len(found) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} <= {len(texts) // 40, len(texts) // 40 + 1}


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_texts_stay_in_place_to_meet_few_labels(spark, folder, texts, monkeypatch, most):
    trained = []
    monkeypatch.setattr(queries, "SENT_LABELS", most)
    monkeypatch.setattr(toxicity, "train", lambda labelled, train=toxicity.train: trained.append(labelled) or train(labelled))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert set(by_id(queries.score_toxicity(spark, folder))) == set(texts)
        assert ("Exchange hashpartitioning(doc_id" in trained[0]._jdf.queryExecution().executedPlan().toString()) == (not most)
        assert {r["doc_id"] for r in trained[0].collect()} == {i for i in texts if zlib.crc32(str(i).encode()) % 5 >= 2}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
