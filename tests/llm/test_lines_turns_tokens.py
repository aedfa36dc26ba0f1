"""Shared lines, the prefix tree of conversations and tokenizer alignment against plain versions, on
texts and chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lobbyrank.llm import queries, repeated_lines
from lobbyrank.llm.common import share_package
from lobbyrank.llm.conversation_tree import conversation_tree
from lobbyrank.llm.repeated_lines import drop_repeated_lines
from lobbyrank.llm.token_alignment import Aligner, align_tokenizers

DOCUMENTS = "doc_id long, text string, __row string, __line string"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- lines


def key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE_SPACE))


def without_shared_lines(rows: list) -> list:
    holders = defaultdict(set)
    cut = [(d, (t or "").split("\n")) for d, t in rows]
    for d, lines in cut:
        for line in lines:
            holders[key(line)].add(-1 if d is None else d)
    out = []
    for d, lines in cut:
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == d]
        out.append((-1 if d is None else d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("broadcast_rows", [None, 0])
def test_lines_that_many_documents_share(spark, monkeypatch, broadcast_rows):
    if broadcast_rows is not None:  # the join for tables too large to broadcast
        join = repeated_lines.join_checked
        monkeypatch.setattr(repeated_lines, "join_checked", lambda *a: join(*a, broadcast_rows))
    rng = random.Random(1)
    footer, accents = "All Rights Reserved, 2020", "ÉTÉ et printemps À la mer"
    own = lambda: "".join(rng.choice("abc dé") for _ in range(rng.randint(0, 40)))
    rows = [(i, "\n".join([own(), f"  {footer.upper() if i % 2 else footer}\t", own()])) for i in range(40)]
    rows += [(50, accents), (51, accents.replace("ET", "et")), (52, f"{accents}\r"), (53, "été et printemps à la mer")]
    rows += [(60, "exactly19characters"), (61, "exactly19characters"), (62, "exactly19characters"),
             (63, "exactly20 characters"), (64, "EXACTLY20 CHARACTERS"), (65, "exactly20 characters\n" * 3)]
    rows += [(70, f"{footer}\n{footer}"), (71, None), (72, ""), (73, "\n\n"), (None, footer), (None, None)]
    rows += [(80, f"once more {footer}"), (80, f"once more {footer}"), (81, f"once more {footer}")]
    rows += [(90, "\n".join(f"line number {i} of a long text" for i in range(5_000)))] * 2
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCUMENTS).repartition(4)
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_text"]
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got.collect()) == without_shared_lines(rows)


def test_no_documents_have_no_lines(spark):
    assert drop_repeated_lines(spark.createDataFrame([], DOCUMENTS)).collect() == []


# --- conversations


def tree_of(conversations: dict) -> list:
    members, children = defaultdict(list), Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = Counter(), Counter()
    for node in members:
        size = len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * size
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
         sha(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(n))))))
        for n, m in members.items())


def found_tree(spark, conversations: dict) -> list:
    rows = [(c, i, *turn, "clash") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(-1 if x is None else x for x in r) for r in conversation_tree(turns, ids).collect())


@pytest.fixture()
def many_shards(spark):
    share_package(spark)
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("n", [0, 1, 2, 40, 400])
def test_prefix_tree(spark, many_shards, n):
    rng = random.Random(n)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["x", "yy", "é", ""]))
    conversations = {i - 3: [turn() for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 8, 9, 12]))] for i in range(n)}
    for i in range(0, n, 3):  # a third of all conversations are the same
        conversations[i - 3] = [("user", "hello")] * 8
    if n > 10:
        conversations[5] = [("user", "hello")] * 600
    assert found_tree(spark, conversations) == tree_of(conversations)


def test_turns_with_nulls_and_repeated_numbers(spark, many_shards):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "user", ""),
            (2, 1, "", "first"), (2, 7, "user", ""), (None, 0, "user", "nobody's")]
    tree = conversation_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in tree.collect()) == [
        (0, 2, 5), (1, 2, 5), (2, 2, 0), (3, 2, 0)]


# --- tokenizers


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_path(), queries.tokenizer_path("piece_bpe_32k.model")


def aligned(texts: list, vocabularies) -> list:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) by walking over whole texts."""
    a_side, b_side = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a_side.encode_special_tokens = True
    aligner = Aligner(*vocabularies)
    found, counts = [], Counter()
    for text in texts:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        spans = []
        for ids, octets in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
            ends, at = [], 0
            for i in ids:
                ends.append((i, at, at := at + len(octets[i])))
            spans.append(ends)
            if b"".join(octets[i] for i in ids) != f" {text}".encode():
                a = b = []
        if not a:
            found.append(None)
            continue
        groups, cuts, first = [], sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}), 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if first <= s and e <= cut)
                                   for side in spans))
            first = cut
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, sha(";".join(groups))))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4])
            for f in found]


def test_alignment_of_two_tokenizers(spark, vocabularies):
    share_package(spark)
    rng = random.Random(4)
    syllables = ["the", "tion", "er", " ", " ", "\n", "été", "日本", "1", "'s", "  ", ".", "ing", "\t", "Q"]
    texts = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += ["one word", "one word", None, "", " ", "\n", "end \n", "x;\r\ny", "a\x1c b", "\x00 b", "a▁b",
              "<|endoftext|> and <s> are text", "\U0001f389\U0001f389 q", "x" * 3_000]
    df = spark.createDataFrame([(i, t, "clash", "") for i, t in enumerate(texts)],
                               "doc_id long, text string, pair string, n_a string").repartition(3)
    want = aligned(texts, vocabularies)
    for held in (10**6, 0):  # pairs sent to tasks, and joined
        got = {r[0]: tuple(r[1:]) for r in align_tokenizers(df, *vocabularies, held_pairs=held).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert align_tokenizers(df.limit(0), *vocabularies).collect() == []


def test_whole_texts_align_alike(vocabularies):
    """Vocabularies whose tokens may span words are aligned text by text, with the same result."""
    texts = ["The end.\nOf  it ", "\n\nstart", "don't 12 é", "<s> a"]
    by_piece, whole = Aligner(*vocabularies), Aligner(*vocabularies)
    whole.by_piece = False
    for aligner in (by_piece, whole):
        aligner.found = [(aligner.counts.rows[n].sum(axis=0).tolist(), ";".join(aligner.written[i] for i in n))
                         for n, _ in (aligner.numbers([t]) for t in texts)]
    assert by_piece.found == whole.found
