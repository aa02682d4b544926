"""Corpus operators against plain Python on small rows; all texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vitrine.llm import lines, mixing, near_duplicates, packing, pseudonyms, quality, search, sharding, toxicity
from vitrine.llm.bpe import BpeTokenizer, ChunkEncoder, encode_documents

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, row string, size int, key int"


def _texts():
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    long = prose(6000)
    base = prose(80)
    near = [base.replace(" ", "  ", 1), base.upper(), base + " extra", base + " " + prose(3), base + " " + prose(30)]
    shared = "A line that stands in many documents"
    with_lines = [f"{prose(12)}\n  {shared.upper()}\t\n{prose(9)}\n{shared}\n" for _ in range(4)]
    odd = [None, "", " \n\t", "one", "one two", "One two", "ÀÉ İ ß   x", "a\r\nb\r\n", "same " * 40]
    return [*odd, long, long + " end", base, *near, *with_lines, *(prose(40) for _ in range(8))]


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, None if i % 7 == 3 else f"s{i % 3}", None, None, "clash", 1, 2) for i, t in enumerate(_texts())]
    return [*found, found[11], (None, "no id, " * 3, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(docs, rows, nothing, size, percent):
    documents, groups = near_duplicates.group_documents(docs, size=size, percent=percent)
    found = {r["owner"]: (r["n"], r["component"]) for r in documents.join(groups, "set_id", "left").collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        w = _words(_lower(text or ""))
        k = min(size, len(w))
        sets[near_duplicates.LAST_ID if doc_id is None else doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert found == {d: (len(s), root[d] if s else None) for d, s in sets.items()}
    assert near_duplicates.keep_one_of_each_group(nothing).count() == 0


@pytest.mark.parametrize(("size", "percent", "n"), [(3, 90, 11), (5, 80, 8), (5, 80, 9)])
def test_short_text_is_linked_with_itself_plus_a_word(spark, size, percent, n):
    text = " ".join(f"w{i}" for i in range(n))
    table = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else " * n)], "doc_id int, text string")
    documents, groups = near_duplicates.group_documents(table, size=size, percent=percent)
    assert {r["owner"]: r["component"] for r in documents.join(groups, "set_id").collect()} == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_one_row_stays_of_near_copies_without_own_ids(spark, doc_id):
    text = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(doc_id, text), (doc_id, text + " more"), (doc_id, "something else")], "doc_id int, text string")
    assert near_duplicates.keep_one_of_each_group(table).count() == 2


def test_lines_of_earlier_documents_go(docs, rows, nothing):
    ids = lambda d: lines.LAST_ID if d is None else d
    key = lambda line: _lower(line.strip(WHITE))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(ids(doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or min(holders[key(x)]) == ids(doc_id)]
        expected[doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)] += 1
    found = lines.drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "text").collect()
    assert Counter(map(tuple, found)) == expected
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_statistics_and_verdict(docs, rows, nothing):
    found = quality.text_statistics(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = Counter()
    for doc_id, text, *_ in rows:
        w = _words(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(5)}
        full = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc_id, len(w), sum(map(len, w)), symbols, len(full) - len(set(full)), len(covered)] += 1
    assert Counter(map(tuple, found.collect())) == expected
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert {9, 11, 25} <= kept and not kept & {0, 1, 2, 3, 8}
    assert quality.keep_good_documents(nothing).count() == 0


@pytest.mark.parametrize("times", [1, 100])
def test_junk_is_rejected_at_any_table_size(spark, times):
    # Votes of plain prose, of prose with repeated words, and of one text full of symbols and repeats.
    rows = [(1, 0, 0)] * 400 + [(1, 0, -1)] * 24 + [(0, -1, 0)] * 20 + [(0, -1, -1)]
    votes = spark.createDataFrame(rows * times, "prose int, symbols int, repetition int")
    model = quality.fit_rules(votes, votes.columns)
    assert all(model.weight(r) >= 0 for r in votes.columns)
    assert votes.where("symbols = -1 and repetition = -1").select(model.posterior().alias("p")).first()["p"] < 0.5


def test_every_rule_can_be_outvoted(spark):
    # Plain prose, junk with symbols for letters, and texts that break one rule each, all made up for the test.
    draw = random.Random(5)
    word = lambda n=5: "".join(draw.choices("abcdefgh", k=n))
    prose = lambda n=40: [word(draw.randint(3, 7)) for _ in range(n)]
    repeated = " ".join(prose(6))
    odd = {
        "symbols": " ".join(w + "#" * (i % 4 == 0) for i, w in enumerate(word(6) for _ in range(40))),
        "letters": " ".join(w + "," * (i % 5 < 3) for i, w in enumerate(word() for _ in range(40))),
        "word_length": " ".join(word(18) for _ in range(40)),
        "capitals": " ".join(prose()).upper(),
        "repetition": " ".join([repeated, *prose(54), repeated]),
        "duplicate_lines": "\n".join(["one two"] * 5 + [" ".join(prose(60))]),
    }
    texts = [*odd.items(), *(("prose", " ".join(prose())) for _ in range(200)), *(("junk", " ".join(f"{w}$$$" for w in prose())) for _ in range(30))]
    stats = quality.text_statistics(spark.createDataFrame(texts, "kind string, text string")).cache()
    votes = stats.select("row.kind", *[v.alias(r) for r, v in quality.rule_votes().items()]).where(F.col("kind").isin(*odd))
    assert {r["kind"]: [n for n in odd if r[n] < 0] for r in votes.collect()} == {n: [n] for n in odd}
    judged = quality.judge(stats).select("row.kind", "kept", "quality").distinct().collect()
    assert {r["kind"] for r in judged if r["kept"]} == {"prose", *odd}
    assert {r["kind"] for r in judged if not r["kept"]} == {"junk"}


def test_ids_equal_the_library(spark, docs, rows):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    found = encode_documents(docs, BpeTokenizer(spark, path)).select("row.doc_id", "ids", "decoded").collect()
    ids = {d: library.encode(t or "", add_special_tokens=False).ids for d, t, *_ in rows}
    assert {r["doc_id"]: r["ids"] for r in found} == ids
    assert {r["doc_id"]: r["decoded"] for r in found} == {d: library.decode(i, skip_special_tokens=False) for d, i in ids.items()}


def test_special_tokens_in_texts_keep_their_ids():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    with open(path) as file:
        encoder = ChunkEncoder(file.read())
    for text in ("a <|endoftext|> b", "x<|startoftext|>y,", "<|endoftext|><|endoftext|>", "<|ENDOFTEXT|> <|endoftext |>"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_encoder_remembers_less_than_100_mib():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as file:
        encoder = ChunkEncoder(file.read())
    for start in range(0, 560_000, 20_000):  # numbers in base 16 stand for words never met before
        encoder.encode(" ".join(f"{n:05x}" for n in range(start, start + 20_000)))
        assert encoder.word_bytes + encoder.chunk_bytes < 100 << 20


def test_mix_comes_near_its_targets(docs, nothing):
    sizes = mixing.document_sizes(docs)
    first, again = (mixing.mix_counts(sizes.drop("row")).collect() for _ in range(2))
    assert Counter(first) == Counter(again)
    taken, target, largest = Counter(), {}, Counter()
    for r in first:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.n_words(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("weight", [1.0, 0.3, 0.1])
def test_no_range_of_keys_is_hot(spark, weight):
    for ranges in (10, 100):
        key = mixing.sampling_key(F.col("id"), F.lit("text"), F.lit(weight), seed=1)
        counts = spark.range(100_000).groupBy(mixing.key_range(key, ranges).alias("range")).count().collect()
        assert max(r["count"] for r in counts) <= 1.1 * 4 / weight * math.exp(weight - 2) * 100_000 / ranges


def test_shards_hold_every_row_once(docs, rows, nothing):
    found = sharding.scratch_shards(docs, shards=4, bucket_bytes=20_000).collect()
    assert Counter(tuple(r["row"]) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.scratch_shards(nothing).count() == 0


def test_best_partners_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=4).round(1).tolist() for i in range(60)}
    vectors |= {7: vectors[8], 61: None, 62: [1.0, None, 1.0, 1.0], 63: [float("nan")] * 4, 64: [float("inf")] * 4}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    found = search.top_k(table, F.col("id") % 10 == 0, k=5)
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items() if i < 60}
    expected = set()
    for q in range(0, 60, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected
    assert search.top_k(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_packed_rows_restore_every_document(docs, rows):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    packed = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path, row_tokens=256).collect()
    pieces = defaultdict(list)
    for r in packed:
        ids, positions = np.frombuffer(r["ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == 256
        for doc, offset, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc].append((offset, ids[a:b].tolist()))
    with open(path, "rb") as ranks:
        encoding = packing._encoding(ranks.read(), packing.PATTERN)
    restored = {d: encoding.decode([i for _, p in sorted(parts) for i in p]) for d, parts in pieces.items()}
    assert restored == {d: t for d, t, *_ in rows if t and d is not None}


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(labels, "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_on_sample(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.where(held_out & F.col("toxic").isNotNull()).select("toxic", toxicity.toxicity(docs, F.col("text"), model).alias("s"))
    right = [(r["s"] >= 0.5) == bool(r["toxic"]) for r in scored.collect()]
    assert sum(right) >= 0.95 * len(right) > 0
    assert 0 <= model.score(None) == model.score("") <= 1


def test_rare_insults_count_beside_common_ones():
    # Made-up words stand for 150 common insults, in 20 training texts each, and 100 rare ones, in 8.
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    plain, common, rare = ([word() for _ in range(n)] for n in (2000, 150, 100))
    text = lambda *extra: " ".join(draw.sample([*draw.choices(plain, k=60), *extra], 60 + len(extra)))
    toxic = [text(insult) for insult in common * 20 + rare * 8]
    model = toxicity.fit([*toxic, *(text() for _ in range(4000))], np.repeat([1, 0], [len(toxic), 4000]))
    assert sum(model.score(text(insult)) >= 0.5 for insult in rare) >= 90
    assert sum(model.score(text()) < 0.5 for _ in range(100)) >= 90


def test_pseudonyms_keep_format_and_link_documents(spark, nothing):
    text = "Ann.7@mail.example, 10.0.255.3; +1 (017) 555-7713, 1999-12-31 31/12/1999 123-45-6789 4111 1111 1111 1111 end"
    same = "not 2021-02-30, not 4111 1111 1111 1112, not 1.2.3.400."
    table = spark.createDataFrame([(1, text, "x"), (2, "again " + text, "x"), (3, same, "x"), (4, None, None), (5, "", None)], "doc_id int, text string, found string")
    out = {r["row"]["doc_id"]: r for r in pseudonyms.pseudonymise(table, "a key for tests").collect()}
    assert out[2]["text"] == "again " + out[1]["text"]
    assert [f["kind"] for f in out[1]["found"]] == ["email", "ip", "phone", "iso_date", "slash_date", "social_security", "card"]
    masks = {r"\d+\.\d+\.\d+\.\d+": "ip", r"\d": "0", "[a-z]": "a", "[A-Z]": "A"}

    def shape(t):
        for pattern, mask in masks.items():
            t = re.sub(pattern, mask, t)
        return t

    assert shape(out[1]["text"]) == shape(text)
    assert not any(f["pseudonym"] in text for f in out[1]["found"])
    card = [int(d) for d in out[1]["found"][-1]["pseudonym"].replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert out[3]["text"] == same and out[4]["text"] is None and out[5]["text"] == ""
    assert pseudonyms.pseudonymise(nothing, "k").count() == 0


def test_every_kind_of_value_is_replaced(spark):
    # Made-up names and numbers; the account numbers are published examples.
    values = {
        "josé@mail.example": "email", "o'neil@mail.example": "email", "иван@почта.example": "email",
        "12/31/1999": "slash_date", "1/2/1980": "slash_date", "5551234567": "phone", "(415) 555-0100x12": "phone",
        "DE89370400440532013000": "iban", "GB82 WEST 1234 5698 7654 32": "iban", "ES91 2100 0418 4502 0005 1332": "iban",
        "2001:db8:0:1:1:1:1:1": "ip6", "fe80::1ff:fe23:4567:890a": "ip6", "::1": "ip6",
    }
    clean = ["DE89370400440532013001", "1700000000", "at 12:30:45", "abc::def", "13/32/1999", "5/6", "l'eau d'or", "a'b @ c"]
    around = ["{}", "See {}, please.", "'{}' OK", "({})"]
    texts = [(v, a.format(v)) for v in [*values, *clean] for a in around]
    found = pseudonyms.pseudonymise(spark.createDataFrame(texts, "value string, text string"), "a key for tests").collect()
    linked = defaultdict(set)
    for r in found:
        value, kinds = r["row"]["value"], [f["kind"] for f in r["found"]]
        assert kinds == ([values[value]] if value in values else []), r
        if value in clean:
            assert r["text"] == r["row"]["text"]
        else:
            assert value not in r["text"], r
            assert kinds == ["slash_date"] or len(r["found"][0]["pseudonym"]) == len(value), r
            linked[value].add(r["found"][0]["pseudonym"])
    assert all(len(p) == 1 for p in linked.values())
    for account in (v for v in values if values[v] == "iban"):
        new = linked[account].pop().replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1 and new[:2] == account[:2]


def test_cards_are_found_beside_other_numbers(spark):
    # Well-known test card numbers, and a made-up one of 19 digits.
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "4000-0000-0000-0002"]
    around = ["{}", "{} 12/25", "{} 123", "12 {}", "123 {} 7", "2024 {}", "{} 1225", "{} 10.0.0.1", "10.0.0.1 {}", "{} 415 555 0100"]
    texts = [(a, c, a.format(c)) for a in around for c in cards] + [("{}", "6000 0000 0000 0000 004", "6000 0000 0000 0000 004")]
    table = spark.createDataFrame(texts, "around string, card string, text string")
    for r in pseudonyms.pseudonymise(table, "a key for tests").collect():
        row, found = r["row"], {f["kind"]: f["pseudonym"] for f in r["found"]}
        assert row["card"] not in r["text"] and len(found["card"]) == len(row["card"]), row["text"]
        assert ("ip" in found) == ("10.0.0.1" in row["text"]) and ("phone" in found) == ("555" in row["text"]), row["text"]
        if len(found) == 1:
            assert r["text"] == row["around"].format(found["card"])


def test_separators_do_not_change_a_pseudonym(spark):
    # A well-known test card number and a made-up phone number.
    texts = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "(415) 555-0100", "415.555.0100", "+1 415 555 0100"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r["row"]["doc_id"]: re.sub(r"^\+1|\D", "", r["text"]) for r in pseudonyms.pseudonymise(table, "a key for tests").collect()}
    assert found[0] == found[1] == found[2] != "4111111111111111" and found[3] == found[4] == found[5] != "4155550100"


def test_permutation_gives_every_value_once(spark):
    values = spark.range(17 * 9).select(pseudonyms.feistel(F.array(F.floor(F.col("id") / 9), F.col("id") % 9), F.array(F.lit(17), F.lit(9)), "k").alias("v"))
    assert {tuple(r["v"]) for r in values.collect()} == {(a, b) for a in range(17) for b in range(9)}


def test_every_stage_takes_odd_and_empty_tables(spark, docs, nothing):
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, nothing):
            out = stage(spark, table, "")
            assert out.count() <= 3 * table.count(), name
            assert out.columns == (["doc_id", "source", "n_tokens", "ids", "decoded"] if name == "BPE encoding" else table.columns)


def test_digest_is_of_the_joined_ids(spark, sf0001):
    from vitrine.llm import jobs

    row = jobs.encode_corpus(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
