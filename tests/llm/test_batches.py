"""How much of a table's texts a task holds at once."""

import numpy as np
import pyarrow as pa

from waiverwire.llm import byte_pairs, repeats
from waiverwire.llm.batches import runs, slices


def test_about_a_million_characters_are_worked_on_at_once():
    sizes = np.full(64, 1 << 16)
    assert max(rows.stop - rows.start for rows in runs(sizes)) == 16
    texts = pa.record_batch([pa.array([b"a" * (1 << 19)] * 9 + [None], pa.binary())], names=["data"])
    chunks = list(repeats._chunks(texts))
    assert max(len(part) for _, _, part in chunks) <= 3
    assert [t for _, _, part in chunks for t in part] == [b"a" * (1 << 19)] * 9 + [b""]


def test_slices_hold_all_rows_in_order():
    batches = [pa.record_batch([pa.array(range(n))], names=["k"]) for n in (7, 0, 3)]
    assert [s["k"].to_pylist() for s in slices(iter(batches), 3)] == [[0, 1, 2], [3, 4, 5], [6], [0, 1, 2]]


def test_decoding_loads_only_the_names_of_ids(monkeypatch):
    monkeypatch.setattr(byte_pairs, "load_model", None)
    names = byte_pairs.load_names(byte_pairs.model_path())
    ids = pa.array([[5, 6], []], pa.list_(pa.int32()))
    assert byte_pairs.join_names(ids, names).to_pylist() == [f"{names[5]} {names[6]}", ""]
