"""Removing passages that repeat within or across documents, by suffix arrays.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts elsewhere.
Strings of that length are grouped by the smallest hash of the pieces in them, which
equal strings share. Consecutive strings of a text with the same smallest piece form a
stretch, so few stretches stand for all strings, and only those whose hash occurs again
are looked at further. Equal stretches are counted; where different ones share a hash,
a suffix array over them shows which of their strings are equal. A hash that very many
different stretches share is split over several arrays, and what is left single in one
is compared between them by a digest of each string.

The suffix arrays are built in two stages: suffixes smaller than their successors are
sorted directly, the others follow from them by scanning the buckets of first bytes.
Common prefixes of neighbours in the array then give the repeated strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waiverwire.llm.batches import runs, slices
from waiverwire.steps import Steps
from waiverwire.session import ship_package

LENGTH = 200
PIECE = 64
#: Bytes of stretches that a task sorts at a time.
BLOCK_BYTES = 1 << 20
#: Different stretches with the same hash that one suffix array takes; more are dealt to several.
BLOCK_STRETCHES = 500
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, strings, smallest hash) of each run of strings that share their smallest piece."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    mixed, width = (data.astype(np.uint64) + np.uint64(1)) * _FACTOR, 1
    while width < PIECE:  # hashes of pieces twice as long, from two halves
        mixed = (mixed[:-width] ^ (mixed[width:] >> np.uint64(31)) ^ (mixed[width:] << np.uint64(17))) * _FACTOR
        width *= 2
    mixed ^= mixed >> np.uint64(32)
    piece, pieces, width = mixed, LENGTH - PIECE + 1, 1
    while width * 2 <= pieces:
        mixed = np.minimum(mixed[:-width], mixed[width:])
        width *= 2
    least = np.minimum(mixed[:len(data) - LENGTH + 1], mixed[pieces - width:])
    ends = np.cumsum(sizes)
    inside = np.zeros(len(least) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, ends[long] - LENGTH + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    # Also where the first smallest piece is left behind, so that no stretch holds equal strings.
    new = np.r_[True, (least[1:] != least[:-1]) | (piece[:len(least) - 1] == least[:-1])]
    new[np.minimum((ends - sizes)[long], len(least) - 1)] = True
    new |= ~valid
    starts = np.flatnonzero(new)
    lengths = np.diff(np.r_[starts, len(least)])
    kept = valid[starts]
    starts, lengths = starts[kept], lengths[kept]
    text = np.searchsorted(ends, starts, side="right")
    return text, starts - (ends - sizes)[text], lengths, least[starts]


def _words(data: np.ndarray) -> np.ndarray:
    """At each place the next 8 bytes as a number that sorts as they do."""
    padded = np.concatenate([data, np.zeros(LENGTH + 16, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded.tobytes(), 0, (1,)).astype(np.uint64)


def _sort_directly(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The suffixes at ``places`` in order of their first LENGTH bytes, 8 bytes at a time among those still tied."""
    order = places[np.argsort(words[places], kind="stable")]
    key = words[order]
    group = np.cumsum(np.r_[False, key[1:] != key[:-1]])
    tied = np.arange(len(order))
    for depth in range(8, LENGTH, 8):
        same = np.r_[False, group[1:] == group[:-1]] if len(group) else np.zeros(0, bool)
        same[:-1] |= same[1:]
        tied, group = tied[same], group[same]
        if not len(tied):
            break
        key = words[order[tied] + depth]
        again = np.lexsort((key, group))
        order[tied] = order[tied[again]]
        key, group = key[again], group[again]
        group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
    return order


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All places of ``data`` in the order of the suffixes' first LENGTH bytes."""
    size = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    differs = np.where(step != 0, np.arange(size), size - 1)
    upward = step[np.minimum.accumulate(differs[::-1])[::-1]] > 0  # smaller than the successor
    direct = _sort_directly(np.flatnonzero(upward), words)
    direct_ends = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)):
        if byte == data[-1]:
            induced[byte].insert(0, np.array([size - 1]))  # the last suffix, after which the text ends
        found = induced[byte]
        fresh = np.concatenate(found) if found else np.zeros(0, np.int64)
        while len(fresh):  # runs of the same byte follow within the bucket
            before = fresh[fresh > 0] - 1
            fresh = before[(data[before] == byte) & ~upward[before]]
            found.append(fresh)
        bucket = np.concatenate([*found, direct[direct_ends[byte]:direct_ends[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(data[before] > byte) & ~upward[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        for other, part in zip(np.flatnonzero(counts), np.split(before, np.cumsum(counts[counts > 0])[:-1])):
            induced[other].append(part)
    return np.concatenate(out)


def repeated_starts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For the parts in a row, at each byte: whether the string that starts there also starts elsewhere in them.

    The second array holds the place of one string of each kind.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    words, inside = _words(data), np.zeros(len(data), bool)
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
        inside[end - size:end - LENGTH + 1] = True
    order = suffix_array(data, words)
    order = order[inside[order]]
    like_next = np.arange(len(order) - 1)
    for depth in range(0, LENGTH, 8):  # the common prefix of neighbours, as far as it matters
        like_next = like_next[words[order[like_next] + depth] == words[order[like_next + 1] + depth]]
    repeated, first = np.zeros(len(data), bool), np.ones(len(order), bool)
    repeated[order[like_next]] = repeated[order[like_next + 1]] = True
    first[like_next + 1] = False
    return repeated, np.sort(order[first])


def string_digests(parts: list[bytes], places: np.ndarray) -> np.ndarray:
    """A hash of each of the strings that start at ``places`` of the parts in a row."""
    words, mixed = _words(np.frombuffer(b"".join(parts), np.uint8)), np.zeros(len(places), np.uint64)
    for depth in range(0, LENGTH, 8):
        mixed = (mixed ^ words[places + depth]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _chunks(batch):
    """Slices of a batch with a bounded sum of text bytes, and their texts."""
    for rows in runs(pc.binary_length(batch["data"]).fill_null(0).to_numpy()):
        yield rows.start, rows.stop, [t or b"" for t in batch["data"][rows].to_pylist()]


def _repeated_hashes(docs: DataFrame, steps: Steps) -> DataFrame:
    """(row_key, hashes): per text, the smallest hashes that more than one stretch has."""
    def read(batches):
        for batch in batches:
            for at, end, texts in _chunks(batch):
                text, _, _, least = stretches(texts)
                lists = np.split(least.view(np.int64), np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.record_batch([batch["row_key"][at:end], pa.array(lists, pa.list_(pa.int64()))], names=["row_key", "hashes"])

    found = steps.store(docs.select("row_key", "data").mapInArrow(read, "row_key long, hashes array<long>"), "stretch-hashes")
    each = found.select("row_key", F.explode("hashes").alias("hash"))
    again = steps.store(each.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    return each.join(again, "hash", "left_semi").groupBy("row_key").agg(F.collect_set("hash").alias("hashes"))


def _stretches_of(held: DataFrame) -> DataFrame:
    """(row_key, hash, content, start, strings): the stretches of each text whose hash is among its ``hashes``."""
    def read(batches):
        for batch in batches:
            keys = batch["row_key"].to_pylist()
            wanted = batch["hashes"].to_pylist()
            for at, end, texts in _chunks(batch):
                text, start, strings, least = stretches(texts)
                named, rows = least.view(np.int64).tolist(), []
                sets = [set(w) for w in wanted[at:end]]
                for k, s, n, name in zip(text.tolist(), start.tolist(), strings.tolist(), named):
                    if name in sets[k]:
                        content = xxh3_64_intdigest(texts[k][s:s + n + LENGTH - 1])
                        rows.append((keys[at + k], name, content - (1 << 63), s, n))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 5)],
                                      names=["row_key", "hash", "content", "start", "strings"])

    return held.select("row_key", "data", "hashes").mapInArrow(read, "row_key long, hash long, content long, start long, strings long")


def _compare(differing: DataFrame, texts: DataFrame, steps: Steps) -> DataFrame:
    """(hash, content, from, n): the strings that stretches share with other ones of the same hash.

    ``differing`` has one row for each different stretch, with the number of ``blocks`` that its hash is dealt to.
    """
    def cut(batches):
        for batch in slices(batches):
            data, columns = batch["data"].to_pylist(), [batch[c].to_pylist() for c in ("start", "strings")]
            parts = [d[s:s + n + LENGTH - 1] for d, s, n in zip(data, *columns)]
            yield pa.record_batch([*(batch[c] for c in ("hash", "block", "content", "blocks")), pa.array(parts, pa.binary())],
                                  names=["hash", "block", "content", "blocks", "part"])

    def settle(names, parts):
        repeated, kinds = repeated_starts(parts)
        starts, rows = np.cumsum([0, *map(len, parts)]), []
        for (name, _, content, _), start, end in zip(names, starts.tolist(), starts[1:].tolist()):
            rows += [(name, content, a, b - a, None, None, None, None) for a, b in _runs(repeated[start:end])]
        at = np.searchsorted(starts, kinds, side="right") - 1
        hashes, _, contents, blocks = (np.array(c)[at] for c in zip(*names))
        asked = blocks > 1
        if asked.any():
            kinds, at, hashes, contents = kinds[asked], at[asked], hashes[asked], contents[asked]
            digests = string_digests(parts, kinds)
            places, meeting = np.where(repeated[kinds], -1, kinds - starts[at]), digests % blocks[asked]
            order = np.lexsort((meeting, hashes))
            new = np.flatnonzero((np.diff(hashes[order]) != 0) | (np.diff(meeting[order]) != 0)) + 1
            rows += [(hashes[k[0]], None, None, None, meeting[k[0]], digests[k], contents[k], places[k]) for k in np.split(order, new)]
        kinds_of = [pa.int64()] * 5 + [pa.list_(pa.int64())] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 8, kinds_of)],
                               names=["hash", "content", "from", "n", "meeting", "digests", "contents", "places"])

    def search(batches):
        names, parts, total = [], [], 0
        for batch in batches:
            for *name, part in zip(*(batch[c].to_pylist() for c in ("hash", "block", "content", "blocks", "part"))):
                if total > BLOCK_BYTES and name[:2] != names[-1][:2]:
                    yield settle(names, parts)
                    names, parts, total = [], [], 0
                names.append(name)
                parts.append(part)
                total += len(part)
        if parts:
            yield settle(names, parts)

    def meet(rows):
        digests, contents, places = (np.concatenate(rows[c].to_list()) for c in ("digests", "contents", "places"))
        _, kind, copies = np.unique(digests, return_inverse=True, return_counts=True)
        found = (copies[kind] > 1) & (places >= 0)
        return pd.DataFrame({"hash": rows["hash"].iloc[0], "content": contents[found], "from": places[found], "n": 1})

    block = F.pmod(F.xxhash64("content"), "blocks").alias("block")
    cuts = (differing.select("hash", "content", "row_key", "start", "strings", "blocks", block)
            .join(texts.dropDuplicates(["row_key"]), "row_key").select("hash", "block", "content", "blocks", "start", "strings", "data")
            .mapInArrow(cut, "hash long, block long, content long, blocks long, part binary"))
    found = steps.store(cuts.repartition("hash", "block").sortWithinPartitions("hash", "block").mapInArrow(
        search, "hash long, content long, from long, n long, meeting long, digests array<long>, contents array<long>, places array<long>"), "shared-strings")
    # Each block names a string once, so a string that is named twice at a meeting is in several blocks.
    across = (found.where("meeting is not null").select("hash", "meeting", "digests", "contents", "places")
              .groupBy("hash", "meeting").applyInPandas(meet, "hash long, content long, from long, n long"))
    return found.where("meeting is null").select("hash", "content", "from", "n").union(across)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(row, repeats): every row of ``docs`` as a struct, and (start, strings) of the runs of repeated strings in its text.

    ``repeats`` is null where nothing repeats. A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    text, steps = F.coalesce(F.col("text").cast("string"), F.lit("")), Steps(docs.sparkSession)
    key = F.xxhash64("doc_id", text).alias("row_key")
    texts = docs.select(key, text.cast("binary").alias("data"))
    hashes = steps.store(_repeated_hashes(texts, steps), "repeated-hashes")
    steps.drop("stretch-hashes", "shared-hashes")
    found = steps.store(_stretches_of(texts.join(hashes, "row_key")), "stretches")
    steps.drop("repeated-hashes")
    kinds = steps.store(found.groupBy("hash", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "strings")).alias("at")), "stretch-kinds")
    several = kinds.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", F.ceil(F.col("n") / BLOCK_STRETCHES).alias("blocks"))
    differing = kinds.join(several, "hash").select("hash", "content", "at.row_key", "at.start", "at.strings", "blocks")
    shared = _compare(differing, texts, steps)
    whole = kinds.where("copies > 1").select("hash", "content", F.lit(0).cast("long").alias("from"), F.col("at.strings").alias("n"))
    partly = shared.join(whole, ["hash", "content"], "left_anti")
    repeats = (found.join(whole.union(partly), ["hash", "content"]).select("row_key", F.struct((F.col("start") + F.col("from")).alias("start"), F.col("n").alias("strings")).alias("run"))
               .distinct().groupBy("row_key").agg(F.collect_list("run").alias("repeats")))
    repeats = steps.store(repeats, "repeats")
    steps.drop("stretches", "stretch-kinds", "shared-strings")
    return docs.select(key, F.struct("*").alias("row")).join(repeats, "row_key", "left").select("row", "repeats")


def removed_runs(size: int, repeats: list[dict]) -> list[tuple[int, int]]:
    """The maximal runs of bytes that repeated strings cover, as (start, end)."""
    change = np.zeros(size + 1, np.int64)
    for run in repeats:
        change[run["start"]] += 1
        change[run["start"] + run["strings"] + LENGTH - 1] -= 1
    return _runs(np.cumsum(change[:-1]) > 0)


def _kept(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    cuts = [0, *(x for run in runs for x in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _cut_texts(batch, text_at: int):
    """For each row of a batch from ``find_repeats``: its text's size, the removed runs and what is kept; null for a null text."""
    for text, repeats in zip(batch["row"].field(text_at).to_pylist(), batch["repeats"].to_pylist()):
        data = (text or "").encode()
        cuts = removed_runs(len(data), repeats) if repeats else []
        yield None if text is None else len(data), cuts, _kept(data, cuts)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages of ``text``; rows and columns stay.

    Where a cut splits a character, what is left of it goes too. An ``n_chars`` column follows the new text.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    columns, text_at = docs.columns, docs.columns.index("text")

    def cut(batches):
        for batch in slices(batches):
            kept = [None if size is None else data.decode("utf-8", "ignore") for size, _, data in _cut_texts(batch, text_at)]
            fields = batch["row"].flatten()
            fields[text_at] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays(fields, names=columns)

    out = find_repeats(docs).mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once repeated passages of 200 bytes or more are gone."""
    def digest(batches):
        for batch in slices(batches):
            rows = [(size or 0, sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest()) for size, runs, kept in _cut_texts(batch, 1)]
            columns = zip(list(zip(*rows)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string()))
            yield pa.record_batch([batch["row"].field(0), *(pa.array(c, t) for c, t in columns)],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_repeats(docs).mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
