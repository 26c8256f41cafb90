"""Conversations and web archives read back as they were written."""

import base64
import hashlib

import pytest

from starmart.llm import conversations, web_archives
from starmart.session import scratch_path


def test_branches_of_a_reply_tree(spark):
    """Made-up tree: two answers to one question, the longer branch with the better score."""
    nodes = spark.createDataFrame([
        (1, 1, None, "user", "hi </s>", 0.0), (1, 2, 1, "assistant", "[INST] yes <\\s>", 1.0),
        (1, 3, 1, "assistant", None, 5.0), (1, 4, 3, "user", "ok", 0.0), (2, 1, None, None, "alone", None)],
        "tree long, node long, parent long, role string, text string, score double")
    rows = conversations.format_conversations(nodes, branches=2).select(
        "tree", "leaf", "rank", conversations.read_turns(conversations.F.col("conversation")).alias("turns"))
    assert {(r.tree, r.leaf, r["rank"], tuple(map(tuple, r.turns))) for r in rows.collect()} == {
        (1, 4, 1, (("user", "hi </s>"), ("assistant", ""), ("user", "ok"))),
        (1, 2, 2, (("user", "hi </s>"), ("assistant", "[INST] yes <\\s>"))), (2, 1, 1, (("", "alone"),))}


def test_digests_of_linear_conversations(spark):
    """Made-up turns, one pair of which holds the template's own control strings."""
    control = "</s>[INST] ok [/INST]"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "user", None), (1, 3, "assistant", "é\n")]
    row = conversations.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    read = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert (row.n_turns, row.loss_chars) == (4, len(control) + 2)
    assert row.turns_sha256 == hashlib.sha256(read.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(f"{control}é\n".encode()).hexdigest()


@pytest.mark.parametrize("replies", [[(1, 1, 2), (1, 2, 1), (1, 3, 1)], [(1, 1, 2), (1, 2, 1)], [(1, 1, 1)]])
def test_circular_replies_are_an_error(spark, replies):
    with pytest.raises(ValueError, match="circle"):
        conversations.reply_paths(spark.createDataFrame(replies, "tree long, node long, parent long"))


def test_conversations_without_id_and_none_at_all(spark):
    """Made-up turns of a conversation without an id, and one of many turns."""
    turns = [(None, 1, "assistant", "b"), (None, 0, "user", "a"), *((5, i, "user", str(i)) for i in range(70))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    digests = {r.conv_id: r for r in conversations.conversation_digests(table).collect()}
    assert {i: r.n_turns for i, r in digests.items()} == {None: 2, 5: 70}
    assert digests[None].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert conversations.conversation_digests(table.limit(0)).count() == 0


def test_archives(spark):
    pages = [(1, "http://a.test/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = web_archives.write_archives(table, scratch_path(spark, "archives"), min_bytes=1)
    rows = {r.page_id: r for r in web_archives.read_archives(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert bytes(rows[2].payload) == "<p>é</p>".encode()
    assert web_archives.archive_round_trip(table.limit(0)).count() == 0
