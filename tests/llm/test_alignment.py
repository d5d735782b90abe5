"""Aligned tokens against a plain comparison of byte ranges, over small made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quakeframe.llm import alignment

SCHEMA = "doc_id long, text string, row string, pairs string"

# Made-up texts; some are odd on purpose.
TEXTS = [
    None, "", " ", "  two  blanks ", "plain words and others", "<|endoftext|> </s> <unk> <0x41>", "é😀 中文 naïve x", "\n\n\t tab",
    "a" * 5_000, "the quick brown fox " * 2_000, "▁ mark", "x\x00y", "ﬁ ½ Å", "12345 3.14", "plain words and others",
]


def _byte_values():
    """Byte-level tokens show each byte as one character: printable ones as themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def _tokens(text):
    """(id, bytes) of all tokens of both tokenizers, read from the tokenizers' own files."""
    folder, values = os.environ["TOKENIZER_DIR"], _byte_values()
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = one.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(values[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, other.id_to_piece(i)) for i in other.encode(text))]
    return a, b


def _ranges(tokens):
    ends = np.cumsum([len(t) for _, t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def _expected():
    links, rows = {}, {}
    for k, text in enumerate(TEXTS):
        a, b = _tokens(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            rows[k], links[k] = (0, 0, 0, 0, ""), []
            continue
        at_a, at_b = _ranges(a), _ranges(b)
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            sides = []
            for tokens, ranges, start in ((a, at_a, i), (b, at_b, j)):
                stop = next(n for n in range(start, len(tokens)) if ranges[n][1] == end) + 1
                sides.append((start, stop))
            (i0, i), (j0, j) = sides
            groups.append(",".join(str(x) for x, _ in a[i0:i]) + "|" + ",".join(str(x) for x, _ in b[j0:j]))
            links.setdefault(k, []).extend(
                (a[x][0], b[y][0]) for x in range(i0, i) for y in range(j0, j)
                if at_a[x][0] < at_b[y][1] and at_b[y][0] < at_a[x][1])
        rows[k] = (len(a), len(b), len(groups), len(links[k]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(x for found in links.values() for x in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return {k: (*row[:4], sum(counts[x] == most[x[1]] for x in links[k]), sum(counts[x] for x in links[k]), row[4])
            for k, row in rows.items()}


@pytest.mark.parametrize("part", [1_000_000, 20])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, part):
    monkeypatch.setattr(alignment, "FREQUENT_PART", part)
    rows = spark.createDataFrame([(i, t, "r", "p") for i, t in enumerate(TEXTS)], SCHEMA).repartition(4)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(rows).collect()}
    assert found == _expected()
    assert found[4][0] > 0 and found[6][0] > 0 and found[1] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "two words", "r", "p")] * 3 + [(None, "two words", "r", "p")], SCHEMA)
    found = alignment.align_tokenizers(rows).collect()
    assert len(found) == 4 and {tuple(r)[1:] for r in found} == {(2, 2, 2, 2, 2, 8, found[0]["groups_sha256"])}
    assert alignment.align_tokenizers(rows.limit(0)).count() == 0


def test_galloping_equals_a_sorted_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 50, 3_000):
        ends = np.cumsum(rng.integers(1, 9, n) ** rng.integers(1, 5, n))
        wanted = np.unique(np.append(rng.integers(1, ends[-1] + 1, n // 3), ends[-1]))
        assert (alignment.gallop(wanted, ends) == np.searchsorted(ends, wanted)).all()
