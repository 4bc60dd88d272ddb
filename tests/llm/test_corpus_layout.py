"""Source mixing and sharding on small tables with odd rows."""

import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from ridgeline.llm.mixing import mix_sources, picks_by_length, source_targets
from ridgeline.llm.sharding import shard_documents


def test_targets_are_capped_and_shared_by_weight():
    targets = source_targets({"a": 100, "b": 100, None: 10, "c": 0}, (3, 1, 2), 1.5, 2)
    assert targets[None] == 20 and targets["c"] == 0 and targets["a"] == 200
    assert abs(sum(targets.values()) - 315) < 1e-9


def test_picked_lengths_come_closest_to_the_budget():
    lengths, counts = np.array([3, 5, 14]), np.array([2, 1, 2])
    each = [3, 3, 5, 14, 14]
    sums = {sum(c) for n in range(6) for c in combinations(each, n)}
    for budget in range(40):
        picks = picks_by_length(lengths, counts, budget)
        assert (picks <= counts).all() and (picks >= 0).all()
        assert (picks * lengths).sum() == max(s for s in sums if s <= budget)


def test_mix_meets_targets_and_repeats(spark, docs_of):
    texts = [None, "", *["w " * (1 + i % 9) for i in range(300)]]
    docs = docs_of(texts, [None if i % 7 == 0 else "s" if i % 3 else "t" for i in range(len(texts))])
    rows = mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 2
        taken[r["target"]] += r["size"] * r["copies"]
    assert len(rows) == len(texts) and all(abs(t - n) <= 1 for t, n in taken.items())
    assert sorted(mix_sources(docs).collect()) == sorted(rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs_of):
    texts = [None, "", *["é" * (i % 50) + str(i // 2) for i in range(2000)], *["hot copy"] * 900]
    rows = shard_documents(docs_of(texts), shards=4).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(raw) + 1 and r["text_crc32"] == zlib.crc32(raw)
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and sorted(size) == [0, 1, 2, 3]
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    in_order = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    runs = [texts[r["doc_id"]] or "" for r in in_order]
    changes = sum(a != b for a, b in zip(runs, runs[1:]))
    cut = sum(len({r["shard"] for r in rows if (texts[r["doc_id"]] or "") == t}) - 1 for t in {"hot copy", ""})
    assert changes <= len(set(runs)) - 1 and cut <= 3
    assert shard_documents(docs_of(texts).limit(0)).count() == 0
