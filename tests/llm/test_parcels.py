import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from playstrata.llm.arrays import mix64
from playstrata.llm.parcels import BLOCK, COUNTS, Inbox, Topic

KEYS = Topic("keys", np.dtype("<u8"))


def mail_for(address, tables):
    return Inbox(pa.concat_tables(tables).filter(pc.field("address") == address))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 200), st.booleans()), min_size=1, max_size=6))
def test_read_and_reply_preserve_order_for_small_compressed_and_incompressible_payloads(
    payload_specs,
):
    sent_keys = [
        mix64(np.arange(size, dtype=np.uint64) * is_distinct + 1)
        for size, is_distinct in payload_specs
    ]
    tables = [
        KEYS.send(keys, np.full(len(keys), 9), sender)
        for sender, keys in enumerate(sent_keys)
    ]
    inbox = mail_for(9, tables[::-1])
    assert inbox.read(KEYS).tolist() == np.concatenate(sent_keys).tolist()
    replies = inbox.reply(KEYS, COUNTS, inbox.read(KEYS) % 1000)
    for sender, keys in enumerate(sent_keys):
        assert (
            mail_for(sender, [replies]).read(COUNTS).tolist() == (keys % 1000).tolist()
        )


def test_single_record_payload_contains_only_raw_bytes():
    keys = mix64(np.arange(500, dtype=np.uint64))
    assert KEYS.send(keys, np.arange(500), 0)["payload"].to_pylist() == [
        key.tobytes() for key in keys
    ]


def test_topic_without_messages_is_empty():
    inbox = Inbox(BLOCK.keep(3, np.arange(4)))
    assert inbox.kept(BLOCK)[0].tolist() == [0, 1, 2, 3]
    assert len(inbox.read(KEYS)) == len(inbox.reply(KEYS, COUNTS, np.empty(0))) == 0
