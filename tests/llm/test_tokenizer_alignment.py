"""Token alignment against whole-text encoding and plain sets of linked ids."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from syncweave.llm import tokenizer_alignment as ta

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_brute_force(texts, paths):
    """Every text encoded whole, every pair of occurrences compared."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    bytes_of = {}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for n, b in enumerate([*visible, *(b for b in range(256) if b not in visible)]):
        bytes_of[chr(b) if b in visible else chr(256 + n - len(visible))] = b
    links = []
    rows = []
    for text in texts:
        row, linked = [0, 0, 0, 0, ""], Counter()
        if text:
            a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(bytes_of[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                groups, left, right, i, j, x, y = [], [], [], 0, 0, 0, 0
                while i < len(a) or j < len(b):
                    if x <= y and i < len(a):
                        x += len(a_bytes[i])
                        left.append(a[i])
                        i += 1
                    else:
                        y += len(b_bytes[j])
                        right.append(b[j])
                        j += 1
                    if x == y:
                        groups.append((left, right))
                        left, right = [], []
                linked = Counter((p, q) for l, r in groups for p in l for q in r)
                spelt = ";".join(f"{','.join(map(str, l))}|{','.join(map(str, r))}" for l, r in groups)
                row = [len(a), len(b), len(groups), linked.total(), hashlib.sha256(spelt.encode()).hexdigest()]
        rows.append(row)
        links.append(linked)
    documents = Counter(pair for linked in links for pair in linked)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(*row[:4], sum(n for p, n in linked.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in linked.items()), row[4])
            for row, linked in zip(rows, links)], {(*p, n, n == most[p[0]]) for p, n in documents.items()}


def test_alignment_equals_whole_text_encoding(spark, paths):
    rng = random.Random(2)
    parts = ["the", "Straße", "漢字かな", " ", "  ", "\n", " \t", "🙂", "it's", "don't!", "<|endoftext|>", "<s>", "12345", "é́", "_", "x" * 30, " ", "-"]
    texts = [None, "", " ", "  a", "a ", "a▁b", "fine text then a▁b", "the the the", "\x00\x01", "a" * 4000, "the cat " * 3000]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)] * 2
    expected, pairs = by_brute_force(texts, paths)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id bigint, text string, block string, n_a int").repartition(3)
    for settings in ({}, {"block_rows": 7, "block_chars": 500}):
        found, counted = ta.align(docs, ta.tokenizer_files(spark, *paths), **settings)
        rows = {r["doc_id"]: tuple(r[f] for f in FIELDS) for r in found.collect()}
        assert rows == dict(enumerate(expected))
        assert set(map(tuple, counted.collect())) == pairs
    assert ta.align(docs.limit(0), ta.tokenizer_files(spark, *paths))[0].isEmpty()


@pytest.mark.parametrize("members, size", [([], 9), ([3], 9), ([0, 8], 9), (range(0, 60_000, 7), 60_000), ([65_535], 65_536)])
def test_packed_sets_read_back(members, size):
    assert ta.unpack(ta.pack(ta.np.array(members, dtype=int), size)).tolist() == list(members)


def test_words_are_cut_at_single_spaces_only():
    text = "one  two three\n four " * 9
    pieces = list(ta.split_words(text, 10))
    assert len(pieces) > 5 and " ".join(word for piece in pieces for word in piece) == text
    assert {word for piece in pieces for word in piece} == {"one  two", "three\n four", "three\n four "}
