import zlib

from ledgerline.llm.sharding import assign_shards


def test_shards_are_gapless_and_grow_only_into_the_new_one(documents):
    texts = [(i, f"text {i % 50}" if i % 7 else None) for i in range(3000)] + [(None, "no key"), (5, "again"), (5, "again")]
    rows = assign_shards(documents(texts), 16).collect()
    assert len(rows) == len(texts)
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 100 < len(slots) < 280
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert 90 < sum(r.grown_shard == 16 for r in rows) < 270
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    for r in rows:
        if r.doc_id is not None and r.doc_id % 7 == 0 and r.doc_id != 5:
            assert (r.size, r.text_crc32) == (1, 0)
        elif r.doc_id == 3:
            assert (r.size, r.text_crc32) == (7, zlib.crc32(b"text 3"))
    assert assign_shards(documents([]), 4).count() == 0


def test_a_key_keeps_its_shard_whatever_else_is_there(documents):
    one = {r.doc_id: r.shard for r in assign_shards(documents({i: "a" for i in range(200)}), 8).collect()}
    two = {r.doc_id: r.shard for r in assign_shards(documents({i: "b" for i in range(100, 300)}), 8).collect()}
    assert all(one[i] == two[i] for i in range(100, 200))
