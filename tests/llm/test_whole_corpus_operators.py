"""Search, packing and token alignment against plain Python on small rows; all texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_corpus_operators import docs, nothing, rows
from vitrine.llm import alignment, bin_slack, lexical, packing
from vitrine.llm.bpe import BpeTokenizer

FILES = os.environ["TOKENIZER_DIR"]


def _terms(text):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def _best(rows, queries, k):
    held = [(d, Counter(_terms(t))) for d, t, *_ in rows]
    held = [(d, c) for d, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for name, text in set(queries):
        scores = []
        for d, c in held:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            scores += [(-score, d is None, d or 0)] if score > 0 else []
        yield from ((name, rank, None if no_id else d, -s) for rank, (s, no_id, d) in enumerate(sorted(scores)[:k], 1))


def test_search_equals_brute_force(spark, docs, rows, nothing, monkeypatch):
    queries = [(n, " ".join(random.Random(n).sample((rows[9 + n % 4][1] or "x").split(), 12))) for n in range(12)]
    queries += [queries[0], (50, None), (51, "!?"), (52, "unheard"), (None, "same LINE, é 0xe9"), (53, "one ONE two")]
    asked = spark.createDataFrame([(n, t, 0, "clash") for n, t in queries], "item_id int, text string, rank int, doc_id string")
    for k, at_once in ((3, 10_000), (10, 4)):
        monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", at_once)
        found = lexical.rank_documents(docs.repartition(3), asked, k=k)
        assert Counter(map(tuple, found.collect())) == Counter(_best(rows, queries, k))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical.rank_documents(nothing, asked).count() == lexical.rank_documents(docs, asked.limit(0)).count() == 0


def test_accumulators_end_without_changing_the_best():
    draw = np.random.default_rng(4)
    ended = 0
    for _ in range(200):
        size, k = int(draw.integers(1, 60)), int(draw.integers(1, 6))
        postings = [np.sort(draw.choice(size, int(draw.integers(0, size + 1)), replace=False)) for _ in range(8)]
        postings.sort(key=len)
        gains = [draw.integers(1, 5 + 200 // (len(p) + 1), len(p)) for p in postings]
        starts = np.cumsum([0, *map(len, postings)])
        exact = np.zeros(size, np.int64)
        for p, g in zip(postings, gains):
            exact[p] += g
        found = lexical.accumulate(np.arange(8), starts, np.concatenate(postings), np.concatenate(gains), size, k, 0)
        best = lambda s: sorted(((-v, i) for i, v in enumerate(s.tolist()) if v), key=tuple)[:k]
        assert best(found) == best(exact) and (found <= exact).all()
        ended += (found != exact).any()
    assert ended > 20  # low-scoring documents were left out


def test_sequences_restore_every_document(spark, docs, rows, nothing):
    path = f"{FILES}/word_bpe_49k.json"
    packed = bin_slack.pack_into_sequences(docs.repartition(3), BpeTokenizer(spark, path), size=64)
    pieces = packed.collect()
    library = Tokenizer.from_file(path)
    expected = Counter((d, tuple(library.encode(t or "", add_special_tokens=False).ids + [1])) for d, t, *_ in rows)
    held, places = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<i4").tolist()
        assert r["start"] == 64 * r["piece"] and r["length"] == len(ids) <= 64
        held[tuple(r["row"])].append((r["piece"], ids))
        places[r["sequence_id"]].append((r["offset"], ids))
    for row, parts in held.items():  # a repeated row has all its pieces twice
        copies = rows.count(row)
        whole = [i for _, ids in sorted(parts)[::copies] for i in ids]
        assert len(parts) % copies == 0 and expected[(row[0], tuple(whole))] >= 1
    assert set(held) == set(rows)
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(len(i) for _, i in parts[:-1])]).tolist()
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<i4").tolist() for r in bin_slack.sequences(packed).collect()}
    assert joined == {s: [i for _, ids in parts for i in ids] for s, parts in places.items()}
    assert all(len(ids) <= 64 for ids in joined.values())
    assert bin_slack.pack_into_sequences(nothing, BpeTokenizer(spark, path)).count() == 0


def test_fullest_combination_equals_brute_force():
    draw = random.Random(6)
    for _ in range(300):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        space = draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * i for s in sums for i in range(n + 1)}
        chosen = bin_slack.fullest(counts, sorted(counts), space)
        assert sum(chosen) == max(s for s in sums if s <= space)
        assert all(n <= counts[length] for length, n in Counter(chosen).items())
        plan = bin_slack.fill_sequences(counts, 32)
        used = Counter()
        for lengths, repeats in plan:
            assert sum(lengths) <= 32 and repeats > 0
            used.update({length: n * repeats for length, n in Counter(lengths).items()})
        assert used == Counter(counts)


def _aligned(texts):
    first = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FILES}/piece_bpe_32k.model")
    alphabet, pairs, docs = alignment.byte_alphabet(), Counter(), []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [
            [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
            [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b],
        ]
        if not text or any(b"".join(side) != f" {text}".encode() for side in sides):
            docs.append((0, 0, [], []))
            continue
        spans = [[(e - len(t), e) for t, e in zip(side, np.cumsum([len(t) for t in side]).tolist())] for side in sides]
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        inside = lambda ids, span, low, high: ",".join(str(i) for i, (s, e) in zip(ids, span) if low <= s and e <= high)
        groups = [f"{inside(a, spans[0], low, high)}|{inside(b, spans[1], low, high)}" for low, high in zip([0, *common], common)]
        links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (u, v) in zip(b, spans[1]) if s < v and u < e]
        pairs.update(links)
        docs.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, j), n in pairs.items():
        best[j] = max(best[j], n)
    return [
        (a, b, len(g), len(x), sum(pairs[p] == best[p[1]] for p in x), sum(pairs[p] for p in x), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for a, b, g, x in docs
    ]


def test_texts_are_encoded_once_to_be_aligned(spark):
    aligner = alignment.TokenAligner(spark, f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model")
    table = spark.createDataFrame([(1, "two words"), (2, "two  more\n\nwords")], "doc_id int, text string")
    found = alignment.align_documents(table, aligner)
    assert found.inputFiles() and all("aligned-texts" in f for f in found.inputFiles())
    aligner.id_bits = 32  # as for vocabularies of more than 65,536 ids
    assert alignment.align_documents(table, aligner).exceptAll(found).count() == 0


def test_cut_texts_need_no_look_ahead():
    with open(f"{FILES}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = file.read()
    whole, cut = (packing._encoding(ranks, p) for p in (packing.PATTERN, packing.PATTERN.replace(packing.LOOK_AHEAD, "")))
    draw, signs = random.Random(3), "aB1 ' \n\n\t\r.,é\x85\xa0\u2003\u3000 \x1c\x1f\u200b'sll世"
    texts = [None, "", *("".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(5000))]
    found = packing.encode_texts(cut, pa.array(texts))
    assert [i.tolist() for i in found] == [whole.encode_ordinary(t or "") for t in texts]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 150])
def test_alignment_equals_brute_force(spark, rows, nothing, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    odd = [" ", "  ", "a ", " a", "a  b", "a\n  b\t c\n", " \n", "x▁y", "no break", "<s> <|endoftext|> </s><0x41>", "é ﬁ \U0001f600", "\x1c a", "\r\n\r\n  q", "don't we'll 12  34 ...  !!"]
    texts = [t for _, t, *_ in rows if len(t or "") < 3000] + odd
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, n_a string")
    aligner = alignment.TokenAligner(spark, f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model")
    found = alignment.align_documents(table, aligner).orderBy("row.doc_id").collect()
    assert [tuple(r)[1:] for r in found] == _aligned(texts)
    assert alignment.align_documents(nothing, aligner).count() == 0


def test_sampled_shingles_take_half_the_width(spark):
    from vitrine.llm.near_duplicates import described_sets

    docs = spark.createDataFrame([("one two three four five",)], "text string")
    found = docs.select(described_sets(docs["text"], 3).alias("set")).select("set.*")
    assert dict(found.dtypes)["shingles"] == "array<int>"
    assert found.first()["n"] == 3
