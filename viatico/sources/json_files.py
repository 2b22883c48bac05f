"""JSON files of any size: one large file is read by as many tasks as it has splits.

A split of a JSON text can't be understood alone, as nobody knows whether it begins within
a string, and how deep.  So the files are read twice.  The first time, each split reports what it does
to a reader that enters it within a string, and to one that doesn't.  Put in order, these
reports say how every split begins.  The second time, each split cuts its text where a list of
documents begins, goes on or ends, and only texts that cross the end of a split are put together.

Spark's text source reads the splits, with the comma as line separator.  A text between two commas never
begins after a backslash, which would leave a third way to enter a split.

Which documents a file holds is defined in :mod:`viatico.sources.envelope`.  Here an element may
be as large as a task can hold, and so may the text around the lists; a list may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from viatico.functions import documents as J
from viatico.session import Workspace
from viatico.sinks.snapshots import new_run_id

_QUOTE, _BACKSLASH, _COMMA, _OPEN_LIST, _CLOSE_LIST = b'"\\,[]'
_STRUCTURE = np.zeros(256, bool)
_STRUCTURE[list(b"[]{},")] = True
_STEP = np.zeros(256, np.int64)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1


def structure(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Where brackets and commas are, how many quotes precede each, and how many quotes there are.

    Escaped quotes don't count.  The text must not begin after a backslash.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    others = np.flatnonzero(data != _BACKSLASH)
    before = np.concatenate([[-1], others])[np.searchsorted(others, quotes)]  # last one that is no backslash
    quotes = quotes[(quotes - before) % 2 == 1]
    at = np.flatnonzero(_STRUCTURE[data])
    return at, np.searchsorted(quotes, at), len(quotes)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray]]:
    """The text of each run of pieces of one split, with the commas between them."""
    last = None
    for batch in batches:
        pieces, files, blocks = (column.to_pylist() for column in batch.columns[:3])
        at = 0
        for key, run in groupby(zip(files, blocks)):
            n = sum(1 for _ in run)
            text = b",".join(pieces[at:at + n])
            opens_file = key != last and key[1] == 0
            yield (key, at, batch), np.frombuffer(text if opens_file else b"," + text, np.uint8)
            at, last = at + n, key


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each split does to a reader: entering outside (0) and within (1) a string.

    ``depth`` is by how much the nesting grows.  ``opened`` has, for each level at which a bracket was opened,
    twice the level, and one more if the last such bracket was that of a list.
    """
    out: dict[tuple, dict] = {}
    for (key, _, _), data in _texts(batches):
        split = out.setdefault(key, {"bytes": 0, "quotes": 0, "depth": [0, 0], "opened": [{}, {}]})
        at, quotes, n = structure(data)
        for entry in (0, 1):
            live = at[(quotes + split["quotes"] + entry) % 2 == 0]
            steps = _STEP[data[live]]
            levels = split["depth"][entry] + np.cumsum(steps) - steps
            opens = steps == 1
            split["opened"][entry].update(zip(levels[opens].tolist(), (data[live[opens]] == _OPEN_LIST).tolist()))
            split["depth"][entry] += int(steps.sum())
        split["bytes"] += len(data)
        split["quotes"] += n
    rows = [{"file": file, "block": block, "bytes": s["bytes"], "quotes": s["quotes"],
             **{f"{name}_{entry}": value for entry in (0, 1) for name, value in (
                 ("depth", s["depth"][entry]), ("opened", [2 * k + v for k, v in s["opened"][entry].items()]))}}
            for (file, block), s in out.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([
        ("file", pa.string()), ("block", pa.int64()), ("bytes", pa.int64()), ("quotes", pa.int64()),
        ("depth_0", pa.int64()), ("opened_0", pa.list_(pa.int64())),
        ("depth_1", pa.int64()), ("opened_1", pa.list_(pa.int64()))]))


REPORT = ("file string, block long, bytes long, quotes long, depth_0 long, opened_0 array<long>, "
          "depth_1 long, opened_1 array<long>")
ENTRIES = "file string, block long, in_string int, depth long, root_list boolean, in_list boolean, bytes long"


def enter(reports: pd.DataFrame) -> pd.DataFrame:
    """How each split of a file begins, from the reports of all of them."""
    in_string, depth, opened, total, out = 0, 0, {}, 0, []
    for split in reports.sort_values("block").itertuples():
        out.append((split.file, split.block, in_string, depth, opened.get(0), opened.get(1, False)))
        levels = split.opened_1 if in_string else split.opened_0
        opened.update((depth + int(x) // 2, bool(x % 2)) for x in levels)
        depth += split.depth_1 if in_string else split.depth_0
        in_string = (in_string + split.quotes) % 2
        total += split.bytes
    return pd.DataFrame(out, columns=["file", "block", "in_string", "depth", "root_list", "in_list"]).assign(bytes=total)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each split at the brackets and commas of its lists of documents.

    These are the root list, or the lists that are members of the root object.  A part has the character
    that it follows and the one that ends it, blank where it goes on in another split or batch.
    """
    key = state = None
    number = turn = 0
    for (found, row, batch), data in _texts(batches):
        if found != key:
            key, number, turn = found, 0, 0
            entry = batch.slice(row, 1).to_pylist()[0]
            state = entry["in_string"], entry["depth"], entry["root_list"], entry["in_list"]
        in_string, depth, root_list, in_list = state
        at, quotes, n = structure(data)
        at = at[(quotes + in_string) % 2 == 0]
        codes, steps = data[at], _STEP[data[at]]
        after = depth + np.cumsum(steps)
        before = after - steps
        if root_list is None and len(roots := np.flatnonzero((steps == 1) & (before == 0))):
            root_list = bool(codes[roots[0]] == _OPEN_LIST)
        base = 0 if root_list else 1
        opens = (steps == 1) & (before == base)
        # For each character the last bracket opened at the level of the lists, or that of an earlier text.
        opener = np.maximum.accumulate(np.where(opens, np.arange(len(at)), -1)) if len(at) else np.empty(0, np.int64)
        listed = np.where(opener >= 0, codes[np.maximum(opener, 0)] == _OPEN_LIST, root_list if base == 0 else in_list)
        cuts = np.flatnonzero(listed & ((opens & (codes == _OPEN_LIST)) | ((codes == _CLOSE_LIST) & (after == base))
                                        | ((codes == _COMMA) & (before == base + 1))))
        text = data.tobytes()
        places, marks = at[cuts].tolist(), [chr(c) for c in codes[cuts]]
        starts, ends = [0, *(p + 1 for p in places)], [*places, len(text)]
        parts = [text[a:b] for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0]] * len(parts)), pa.array([key[1]] * len(parts), pa.int64()),
            pa.array([turn] * len(parts), pa.int64()),
            pa.array(range(number, number + len(parts)), pa.int64()), pa.array(["", *marks]), pa.array([*marks, ""]),
            pa.array(parts, pa.binary())], ["file", "block", "turn", "number", "follows", "ends", "text"])
        number, turn = number + len(cuts), turn + 1
        base_lists = [(level, codes[last[-1]] == _OPEN_LIST) for level in (0, 1)
                      if len(last := np.flatnonzero((steps == 1) & (before == level)))]
        in_list = dict(base_lists).get(1, in_list)
        state = (in_string + n) % 2, depth + int(steps.sum()), root_list, bool(in_list)


PARTS = "file string, block long, turn long, number long, follows string, ends string, text binary"


@dataclass
class JsonFiles:
    """What some JSON files hold."""
    documents: DataFrame   # file, position, doc
    unreadable: DataFrame  # file: those that are no valid JSON text


def read_json_files(spark: SparkSession, path: str, ws: Workspace) -> JsonFiles:
    """The documents of all JSON files under ``path``; those of invalid files are left out.

    An element that is no variant, because an object in it repeats a key, is kept as text.  Spark's sources
    pass over files of no length, so these are in neither table.
    """
    pieces = spark.read.option("lineSep", ",").text(path).select(
        F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    sizes = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))
    run = new_run_id()

    def stored(table: DataFrame, name: str) -> DataFrame:
        location = ws.path("json_files", run, name)
        table.write.parquet(location)
        return spark.read.schema(table.schema).parquet(location)

    # One row for each split, so it is about a millionth of the text.
    entries = stored(pieces.mapInArrow(_report, REPORT).groupBy("file").applyInPandas(enter, ENTRIES), "entries")
    parts = stored(pieces.join(F.broadcast(entries.drop("bytes")), ["file", "block"])
                   .select("value", "file", "block", "in_string", "depth", "root_list", "in_list")
                   .mapInArrow(_cut, PARTS), "parts")

    # Parts are numbered through the file by the number of cuts in the splits before.
    cuts = parts.groupBy("file", "block").agg(F.max("number").alias("cuts"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cuts.select("file", "block", F.coalesce(F.sum("cuts").over(earlier), F.lit(0)).alias("offset"))
    numbered = parts.join(F.broadcast(offsets), ["file", "block"]).withColumn("number", F.col("number") + F.col("offset"))
    broken = (F.col("follows") == "") | (F.col("ends") == "")
    order = F.struct("block", "turn", "text")
    joined = (numbered.where(broken).groupBy("file", "number")
              .agg(F.max("follows").alias("follows"), F.max("ends").alias("ends"), F.sort_array(F.collect_list(order)).alias("texts"))
              .select("file", "number", "follows", "ends", F.array_join(
                  F.transform("texts", lambda x: x["text"].cast("string")), "").alias("text")))
    whole = numbered.where(~broken).select("file", "number", "follows", "ends", F.col("text").cast("string").alias("text"))
    texts = stored(whole.unionByName(joined), "texts")

    element = F.col("follows").isin("[", ",")
    empty_list = (F.col("follows") == "[") & (F.col("ends") == "]") & F.col("text").rlike(r"^[ \t\r\n]*$")
    elements = texts.where(element & ~empty_list)
    around = (texts.where(~element).groupBy("file")
              .agg(F.sort_array(F.collect_list(F.struct("number", "text"))).alias("outside"))
              .select("file", F.array_join("outside.text", "[]").alias("text"),
                      F.get("outside.number", F.lit(1)).alias("stop")))
    lengths = entries.groupBy(F.col("file").alias("path")).agg(F.max("bytes").alias("bytes"))
    # The text source drops a comma that ends a file, which only the file's size tells.
    cut_short = sizes.join(lengths, "path", "left").where("bytes is null or size = bytes + 1").select(F.col("path").alias("file"))
    unreadable = stored(elements.where(~J.is_strict_json(F.col("text"))).select("file")
                        .union(around.where(~J.is_strict_json(F.col("text"))).select("file"))
                        .union(cut_short).distinct(), "unreadable")

    as_doc = F.coalesce(F.try_parse_json("text"), F.btrim("text", F.lit(" \t\r\n")).cast("variant"))
    # The first list has parts 1 to its end; a file without any list is one document if it is an object.
    listed = (elements.join(around.select("file", "stop"), "file").where(F.col("number") < F.col("stop"))
              .select("file", (F.col("number") - 1).cast("int").alias("position"), as_doc.alias("doc")))
    single = around.where("stop is null and ltrim(text) like '{%'").select("file", F.lit(0).alias("position"), as_doc.alias("doc"))
    return JsonFiles(listed.union(single).join(unreadable, "file", "left_anti"), unreadable)
