"""Groups of equal texts against a dictionary of all texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quayside.llm import exact_copies

SCHEMA = "doc_id long, text string, row long, first string, kept int"


def plain_groups(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc))
    out = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        out += [(m[2], keep, len(members), hashlib.sha256(text.encode()).digest()) for m in members]
    return groups, sorted(out, key=str)


def found_groups(spark, rows, parts):
    frame = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in rows], SCHEMA).repartition(parts)
    found = exact_copies.copy_groups(frame).collect()
    return sorted([(r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found], key=str), sum(r.kept for r in found), found


def test_groups_equal_those_of_a_dictionary(spark, monkeypatch):
    random.seed(3)
    words = ["the", "ship", "漢字", "é", "a b", "\n", "İ"]
    texts = [None, "", " \t\n", "a b", "ab ", "a  b", "a b", "AB", "long " * 30_000, "long" * 30_000, "long" * 30_000 + "x"]
    texts += [" ".join(random.choices(words, k=random.randint(1, 5))) for _ in range(400)]
    texts += ["one common text"] * 300
    rows = list(enumerate(texts)) + [(None, "a b"), (None, "no id"), (3, "a b"), (3, "a b")]
    groups, want = plain_groups(rows)
    got, kept, found = found_groups(spark, rows, 4)
    assert got == want and kept == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", 40_000)  # tasks merge in several rounds, and tries spill
    assert found_groups(spark, rows, 2)[:2] == (want, len(groups))


@pytest.mark.parametrize("front, limit", [("", 30_000), ("common start ", 30_000), ("common start ", 3_000)])
def test_tries_spill_subtrees_without_loss(front, limit):
    random.seed(4)
    texts = [(front + "".join(random.choices("ab", k=random.randint(0, 14)))).encode() * 9 for _ in range(3000)]
    texts += ["".join(random.choices("co", k=random.randint(0, 6))).encode() for _ in range(300)]  # forks above what was spilled
    trie = exact_copies.OwnerTrie(limit)
    want = defaultdict(list)
    for i, text in enumerate(texts):
        trie.insert(text, (-i,), 1, [i])
        want[text].append(i)
    assert any(n.file for n in exact_copies._nodes(trie.root))
    found = {text: (owner[0], owner[1], sorted(owner[2])) for text, owner in trie.owners()}
    assert found == {text: ((-max(m),), len(m), m) for text, m in want.items()}


def test_empty_table(spark):
    assert exact_copies.copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
