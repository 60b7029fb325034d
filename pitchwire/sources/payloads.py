"""Raw forum payloads: listing pages and thread fetches.

Payloads that are not JSON go to a reject output. Threads nest replies to any
depth, which no fixed schema can describe and which parsers that call themselves
give up on, and Spark's own reader takes text after the first value; so payloads
are read in Python tasks by a strict parser that keeps its own stack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POST = ("name", "id", "title", "selftext", "subreddit", "created", "created_utc", "author")
_PAGE = T.StructType([
    T.StructField("valid", T.BooleanType()), T.StructField("after", T.StringType()),
    T.StructField("children", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in _POST] + [T.StructField("num_comments", T.LongType())]))),
])
_PAGE_ARROW = pa.struct({
    "valid": pa.bool_(), "after": pa.string(),
    "children": pa.list_(pa.struct({**dict.fromkeys(_POST, pa.string()), "num_comments": pa.int64()})),
})

#: Characters of payloads that a task reads before it hands on what they hold.
PIECE_SIZE = 1_000_000


def payload_pieces():
    """How tasks cut batches of payloads, so that their memory follows the longest
    payload and not the thousands of parsed ones that a batch holds."""
    limit = PIECE_SIZE

    def pieces(batches):
        for batch in batches:
            piece, held = [], 0
            for payload in batch:
                piece.append(payload)
                held += len(payload or "")
                if held > limit:
                    yield piece
                    piece, held = [], 0
            if piece:
                yield piece

    return pieces


def payload_reader(reader: Callable, kind: pa.DataType):
    """``reader``, which takes batches of texts and gives lists of results, as a function
    of Arrow columns. Each text leaves its column only when its turn comes, so a task
    holds a batch once and not a second time as Python strings."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for piece in reader((payload.as_py() for payload in batch) for batch in batches):
            yield pa.array(piece, kind)

    return read


def _listing_reader():
    read, write, pieces, fields = json_reader(), text_writer(), payload_pieces(), _POST

    def count(value):
        return value if type(value) is int and 0 <= value < 1 << 63 else None

    def post(data):
        data = data if isinstance(data, dict) else {}
        return {**{f: write(data.get(f)) for f in fields}, "num_comments": count(data.get("num_comments"))}

    def page(payload):
        try:
            listing = read(payload)
        except (TypeError, ValueError):
            return False, None, None
        data = listing.get("data") if isinstance(listing, dict) else None
        data = data if isinstance(data, dict) else {}
        children = data.get("children")
        posts = [c.get("data") if isinstance(c, dict) else None for c in children] if isinstance(children, list) else []
        return True, write(data.get("after")), [post(p) for p in posts]

    def pages(batches):
        for piece in pieces(batches):
            yield [page(p) for p in piece]

    return pages


def with_listing(pages: DataFrame) -> DataFrame:
    """Add ``valid`` (the payload is JSON) and ``page`` (its ``after`` token and
    the fields of its posts as strings, numbers as their JSON text; ``num_comments`` is
    a number, null for anything but a JSON integer from 0). JSON of another shape is a page without posts. Pages that have been read stay as they are."""
    if "page" in pages.columns:
        return pages
    reader = F.arrow_udf(payload_reader(_listing_reader(), _PAGE_ARROW), _PAGE).asNondeterministic()  # else each use parses again
    return pages.withColumn("page", reader("payload")).withColumn("valid", F.col("page.valid"))


def listing_children(pages: DataFrame) -> DataFrame:
    """One row per child of every valid page, with its 0-based position."""
    return with_listing(pages).where("valid").select(
        "page_id", "forum", "fetched_at", F.posexplode("page.children").alias("child", "c")
    ).select("page_id", "forum", "fetched_at", F.col("child").cast("int"), "c.*")


def listing_values(pages: DataFrame, path: str) -> DataFrame:
    """``(page_id, child, name, value)`` of every child of the valid pages, ``value``
    being the string at a dotted ``path`` inside the child's data; null where a step is
    missing or something else than a string stands there."""

    pieces = payload_pieces()

    def values(batches):
        read, write, steps = json_reader(), text_writer(), path.split(".")

        def at(child, steps):
            for step in steps:
                child = child.get(step) if isinstance(child, dict) else None
            return child

        def children(payload):
            try:
                found = at(read(payload), ["data", "children"])
            except (TypeError, ValueError):
                return []
            posts = found if isinstance(found, list) else []
            strings = [at(p, ["data", *steps]) for p in posts]
            return [{"name": write(at(p, ["data", "name"])), "value": write(v) if isinstance(v, str) else None} for p, v in zip(posts, strings)]

        for piece in pieces(batches):
            yield [children(p) for p in piece]

    kind = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
    read = F.arrow_udf(payload_reader(values, kind), "array<struct<name:string,value:string>>")
    return pages.select("page_id", F.posexplode(read("payload")).alias("child", "c")).select("page_id", F.col("child").cast("int"), "c.*")


def listing_rejects(pages: DataFrame) -> DataFrame:
    """Listing pages whose payload is not JSON, as stored."""
    return with_listing(pages).where(~F.col("valid")).select("page_id", "forum", "fetched_at", "payload")


def json_reader():
    """A JSON parser for payloads of any depth and size, which raises
    ``ValueError`` for anything else. Built as a closure, so that tasks receive
    it by value and need no installed copy of this package."""
    import json
    import re

    space = re.compile(r"[ \t\n\r]*").match
    scalar = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?").match

    def refuse(constant):
        raise ValueError(constant)

    def key_at(text, at):
        at = space(text, at).end()
        if text[at : at + 1] != '"':
            raise ValueError("a key must be a string")
        key, at = json.decoder.scanstring(text, at + 1, True)
        at = space(text, at).end()
        if text[at : at + 1] != ":":
            raise ValueError("a key needs a value")
        return key, at + 1

    def read_deep(text):
        at, inside = 0, []  # open containers, each with the key of the value to come
        while True:
            at = space(text, at).end()
            mark = text[at : at + 1]
            if mark and mark in "{[":
                value, end = ({}, "}") if mark == "{" else ([], "]")
                at = space(text, at + 1).end()
                if text[at : at + 1] != end:
                    key, at = key_at(text, at) if mark == "{" else (None, at)
                    inside.append((value, key))
                    continue
                at += 1
            elif mark == '"':
                value, at = json.decoder.scanstring(text, at + 1, True)
            else:
                found = scalar(text, at)
                if not found:
                    raise ValueError("no value")
                value, at = json.loads(found.group()), found.end()
            while inside:
                container, key = inside[-1]
                named = isinstance(container, dict)
                if named:
                    container[key] = value
                else:
                    container.append(value)
                at = space(text, at).end()
                mark = text[at : at + 1]
                at += 1
                if mark == ",":
                    if named:
                        key, at = key_at(text, at)
                        inside[-1] = (container, key)
                    break
                if mark != ("}" if named else "]"):
                    raise ValueError("a container is not closed")
                value = inside.pop()[0]
            else:
                if space(text, at).end() != len(text):
                    raise ValueError("text after the value")
                return value

    def read(text):
        try:
            return json.loads(text, parse_constant=refuse)
        except RecursionError:
            return read_deep(text)

    return read


def text_writer():
    """How a JSON value is read into a string column: strings as they are, with
    lone surrogates replaced, other values as their JSON text."""
    import json

    def write(value):
        if value is None:
            return None
        text = value if isinstance(value, str) else json.dumps(value)
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    return write


_HEAD = ("name", "title", "selftext", "subreddit")


def _thread_reader():
    read, write, pieces, fields = json_reader(), text_writer(), payload_pieces(), _HEAD

    def head(payload):
        try:
            thread = read(payload)
        except (TypeError, ValueError):
            return (False, *[None] * len(fields))
        at = thread
        for step in (0, "data", "children", 0, "data"):
            kind = list if isinstance(step, int) else dict
            at = at[step] if isinstance(at, kind) and (step in at if kind is dict else len(at) > step) else None
        at = at if isinstance(at, dict) else {}
        return (isinstance(thread, list), *[write(at.get(f)) for f in fields])

    def heads(batches):
        for piece in pieces(batches):
            yield [head(p) for p in piece]

    return heads


def with_thread(threads: DataFrame) -> DataFrame:
    """Add ``valid`` (the payload is a JSON array) and ``head`` (name, title,
    selftext and subreddit of the post that the thread starts with). Threads that
    have been read stay as they are."""
    if "head" in threads.columns:
        return threads
    kind = pa.struct({"valid": pa.bool_(), **dict.fromkeys(_HEAD, pa.string())})
    reader = F.arrow_udf(payload_reader(_thread_reader(), kind), f"valid boolean, {', '.join(f'{f} string' for f in _HEAD)}")
    return threads.withColumn("head", reader("payload")).withColumn("valid", F.col("head.valid"))


def thread_rejects(threads: DataFrame) -> DataFrame:
    return with_thread(threads).where(~F.col("valid")).select("fetch_id", "link_id", "fetched_at", "payload")
