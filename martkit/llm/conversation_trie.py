"""Prefix trie of conversations: which openings are shared, and by how many.

Each distinct turn gets an id of fixed width, a digest of its role and text, and a
conversation becomes the string of its turns' ids. Ids are compared byte by byte,
from the first, in an adaptive radix tree: inner nodes change their layout as they
gain children, and chains without branches are stored as one path. Only depths at
which a whole turn ends are reported.

Equal conversations are merged first. The rest is dealt to tasks by ranges of the
string, so that a common opening spreads over many tasks. A task builds one tree
for each run of neighbouring strings. What lies inside a run is complete; the few
nodes on its borders, shared with neighbouring runs, are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import WORD, stored

#: Bytes of a turn's id.
WIDTH = 16
#: Turns, over all conversations, that one tree holds.
RUN = 100_000
#: Ids that are hashed at once.
PIECE = 512


class Inner:
    """A node with up to 256 children, each found by one byte.

    Up to 16 children are kept beside a sorted list of their bytes, up to 48 behind
    a table from byte to place, and more in one slot for each byte."""

    __slots__ = ("children", "end", "layout", "path", "places")

    def __init__(self, path: bytes):
        self.path = path  # the bytes between the parent's end and this node's
        self.end = None  # what is stored for the string that ends here
        self.layout = 16
        self.places = bytearray()
        self.children: list[Inner | None] = []

    def find(self, byte: int) -> Inner | None:
        if self.layout == 256:
            return self.children[byte]
        place = self.places.find(byte) if self.layout == 16 else self.places[byte] - 1
        return self.children[place] if place >= 0 else None

    def replace(self, byte: int, child: Inner) -> None:
        if self.layout == 256:
            self.children[byte] = child
        else:
            self.children[self.places.find(byte) if self.layout == 16 else self.places[byte] - 1] = child

    def add(self, byte: int, child: Inner) -> None:
        """Add a child at a free byte, in a larger layout if this one is full."""
        if self.layout == 16 and len(self.children) == 16:
            table = bytearray(256)
            for place, b in enumerate(self.places):
                table[b] = place + 1
            self.layout, self.places = 48, table
        elif self.layout == 48 and len(self.children) == 48:
            self.children = [self.children[place - 1] if place else None for place in self.places]
            self.layout, self.places = 256, bytearray()
        if self.layout == 16:
            place = sum(b < byte for b in self.places)
            self.places.insert(place, byte)
            self.children.insert(place, child)
        elif self.layout == 48:
            self.children.append(child)
            self.places[byte] = len(self.children)
        else:
            self.children[byte] = child


def insert(root: Inner, key: bytes, value: object) -> None:
    """Add ``key`` to the tree, dividing a stored path where it leaves it."""
    node, at = root, 0
    while at < len(key):
        child = node.find(key[at])
        if child is None:
            child = Inner(key[at:])
            node.add(key[at], child)
            node = child
            break
        path = child.path
        if key.startswith(path, at):
            node, at = child, at + len(path)
            continue
        rest = key[at : at + len(path)]
        same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
        above = Inner(path[:same])
        child.path = path[same:]
        above.add(child.path[0], child)
        node.replace(key[at], above)
        node, at = above, at + same
    node.end = value


@dataclass(slots=True)
class Turn:
    """A reported node, with the sums over its members and what lies below it."""

    key: bytes
    words: int = 0
    conv_id: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def join(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs

    def close(self) -> None:
        """All children are known: add the node's own share."""
        self.leaves = self.leaves if self.children else 1
        self.saved += (self.convs - 1) * self.words

    def adopt(self, child: Turn) -> None:
        self.leaves += child.leaves
        self.saved += child.saved

    def row(self, parent: int | None) -> tuple:
        return (digest(self.key), self.conv_id, len(self.key) // WIDTH, parent, self.convs, self.children, self.leaves, self.saved)


def digest(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[:WIDTH]


def turns(root: Inner, shared: set[bytes]) -> Iterator[tuple[Turn, Turn | None]]:
    """All reported nodes of a tree with their parents, deepest first.

    Nodes whose key is in ``shared`` are not closed, as they may have more members
    and children elsewhere."""

    def report(key: bytes, below: list[Turn], end: tuple | None, words: list[int]) -> Turn:
        turn = Turn(key, words[len(key) // WIDTH - 1] if key else 0)
        if end:
            turn.join(*end[:2])
        for child in below:
            turn.join(child.conv_id, child.convs)
            if child.key not in shared:
                turn.children += 1
                turn.adopt(child)
        if key not in shared:
            turn.close()
        return turn

    # (node, key up to its end, reported nodes found below it, its children, words of some string through it)
    stack = [[root, b"", [], iter(root.children), root.end[2] if root.end else []]]
    while stack:
        node, key, below, rest, words = stack[-1]
        child = next((c for c in rest if c), None)
        if child:
            stack.append([child, key + child.path, [], iter(child.children), child.end[2] if child.end else []])
            continue
        stack.pop()
        start = len(key) - len(node.path)
        depth = len(key) - len(key) % WIDTH
        end = node.end
        while depth > start or not key:
            turn = report(key[:depth], below, end, words)
            for child in below:
                yield child, turn
            below, end = [turn], None
            if not key:
                yield turn, None
                return
            depth -= WIDTH
        above = stack[-1]
        above[2].extend(below)
        above[4] = above[4] or words


def common_turns(a: bytes, b: bytes) -> int:
    size = next((i for i in range(0, min(len(a), len(b)), WIDTH) if a[i : i + WIDTH] != b[i : i + WIDTH]), min(len(a), len(b)))
    return size // WIDTH


def turn_ids(turns: Column, role: str = "role", text: str = "text") -> Column:
    """The string of a conversation: the ids of its turns, one after the other."""

    def one(turn: Column) -> Column:
        own, said = (F.coalesce(turn[c], F.lit("")) for c in (role, text))
        return F.substring(F.sha2(F.concat_ws(":", F.length(own).cast("string"), own, said), 256), 1, 2 * WIDTH)

    return F.unhex(F.concat_ws("", F.transform(turns, one)))


def conversation_ends(convs: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id`` and the ``node`` of the trie at which each conversation ends."""
    return convs.select(F.col(conv_id).alias("conv_id"), node_id(turn_ids(F.coalesce(turns, F.array()))).alias("node"))


def node_id(key: Column) -> Column:
    return F.unhex(F.substring(F.sha2(key, 256), 1, 2 * WIDTH))


def prefix_trie(convs: DataFrame, conv_id: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``convs`` has a row for each conversation: an id and its turns, an array of
    (role, text) in order. Returns ``node`` (an id of the opening), ``conv_id`` (the
    smallest of its members), ``depth`` in turns, ``parent_conv_id`` (that of the
    opening one turn shorter), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree) and ``saved_tokens``: the words that need not
    be processed again if every opening in the subtree is processed once.

    A null role or text counts as empty, null turns as none; conversations without
    an id are left out. Repeated rows count as members each time. An empty table has
    no nodes."""
    table = convs.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"), F.coalesce(turns_column, F.array()).alias("turns"))
    words = F.transform("turns", lambda t: F.size(F.regexp_extract_all(F.coalesce(t["text"], F.lit("")), F.lit(WORD), F.lit(0))))
    keyed = table.select(turn_ids(F.col("turns")).alias("key"), "conv_id", words.alias("words"))
    distinct = keyed.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.any_value("words").alias("words"))
    distinct = stored(distinct, "conversation_trie")
    dealt = distinct.repartitionByRange("key").sortWithinPartitions("key")
    schema = "node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, parent binary, open binary, words bigint"
    found = stored(dealt.mapInArrow(trie_runs, schema), "conversation_trie")
    columns = found.columns[:8]
    # Border nodes are few, at most the openings at both ends of each run.
    border = found.where("open is not null").select("open", *columns, "words").repartition(1).sortWithinPartitions("open")
    border = stored(border.mapInArrow(merged_borders, schema), "conversation_trie").select(*columns)
    inside = found.where("open is null")
    hanging = inside.where("parent is not null").drop("parent_conv_id")
    hanging = hanging.join(border.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return border.unionAll(inside.where("parent is null").select(*columns)).unionAll(hanging.select(*columns))


NODES = pa.schema(
    [("node", pa.binary())]
    + [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("parent", pa.binary()), ("open", pa.binary()), ("words", pa.int64())]
)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def trie_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees over runs of the task's strings, which come in order.

    A node inside a run is complete. It names its ``parent`` if that lies on the
    border; a border node comes as a part, with its key in ``open``."""

    def tree(run: list[tuple], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
        root = Inner(b"")
        for key, *value in run:
            insert(root, key, tuple(value))
        shared = {b""}
        for key, other in ((run[0][0], before), (run[-1][0], after)):
            # Next to another task any opening may be shared.
            size = len(key) // WIDTH if other is None else common_turns(key, other)
            shared.update(key[: i * WIDTH] for i in range(size + 1))
        for turn, parent in turns(root, shared):
            if turn.key in shared:
                yield (*turn.row(None), None, turn.key, turn.words)
            elif parent.key in shared:
                yield (*turn.row(None), digest(parent.key), None, turn.words)
            else:
                yield (*turn.row(parent.conv_id), None, None, turn.words)

    def rows() -> Iterator[tuple]:
        run, size, before = [], 0, None
        for batch in batches:
            for key, conv_id, n, words in zip(*(batch.column(c).to_pylist() for c in ("key", "conv_id", "n", "words"))):
                if size > RUN:
                    yield from tree(run, before, key)
                    run, size, before = [], 0, run[-1][0]
                run.append((key, conv_id, n, words))
                size += len(words) + 1
        if run:
            yield from tree(run, before, None)

    yield from in_batches(rows(), NODES)


def merged_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of border nodes, which come in order, and close them.

    Holds only the nodes from the root to the current one."""

    def rows() -> Iterator[tuple]:
        path: list[Turn] = []

        def leave() -> tuple:
            turn = path.pop()
            turn.close()
            if path:
                path[-1].adopt(turn)
            return (*turn.row(path[-1].conv_id if path else None), None, None, turn.words)

        for batch in batches:
            for part in batch.to_pylist():
                key = part["open"]
                while path and not key.startswith(path[-1].key):
                    yield leave()
                if not path or path[-1].key != key:
                    if path:
                        path[-1].children += 1
                    path.append(Turn(key, part["words"]))
                turn = path[-1]
                turn.join(part["conv_id"], part["n_convs"])
                turn.children += part["n_children"]
                turn.leaves += part["n_leaves"]
                turn.saved += part["saved_tokens"]
        while path:
            yield leave()

    yield from in_batches(rows(), NODES)


def joined_ids_digest(members: DataFrame, group: str, number: str) -> DataFrame:
    """``group`` and ``digest``: the SHA-256, in hexadecimal, of its numbers in
    ascending order, joined by commas.

    A group of any size is read in pieces that are sorted over the cluster."""

    def pieces(batches):
        own, text = None, []
        for batch in batches:
            for g, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and (g != own or len(text) == PIECE):
                    yield own, int(text[0]), ",".join(text)
                    text = []
                own = g
                text.append(str(n))
        if text:
            yield own, int(text[0]), ",".join(text)

    def digests(batches):
        own, state = None, None
        for batch in batches:
            for g, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state and g == own:
                    state.update(b",")
                else:
                    if state:
                        yield own, state.hexdigest()
                    own, state = g, hashlib.sha256()
                state.update(text.encode())
        if state:
            yield own, state.hexdigest()

    piece = pa.schema([("g", pa.binary()), ("first", pa.int64()), ("text", pa.string())])
    result = pa.schema([("g", pa.binary()), ("digest", pa.string())])
    chosen = stored(members.select(F.col(group).alias("g"), F.col(number).alias("n")), "ids_digest")
    cut = chosen.repartitionByRange("g", "n").sortWithinPartitions("g", "n").mapInArrow(lambda b: in_batches(pieces(b), piece), "g binary, first bigint, text string")
    whole = cut.repartition("g").sortWithinPartitions("g", "first").select("g", "text").mapInArrow(lambda b: in_batches(digests(b), result), "g binary, digest string")
    return whole.select(F.col("g").alias(group), "digest")
