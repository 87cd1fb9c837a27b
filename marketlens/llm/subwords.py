"""Distinct random segmentations of texts into the pieces of a SentencePiece vocabulary.

The segmentations of a text are the paths of a lattice. Every path has a probability, the
product of its pieces' weights, and perturbing all log probabilities with Gumbel noise makes
the k best paths a sample without replacement. They are found by A* search from the top: the
noise of a whole subtree is known before the subtree is opened, so the search walks straight
to the best path, leaves each branch it passes in a pool with its exact bound, and goes on
from the best branch for the next path. The noise depends on the row's key and the place in
the text only, so a rerun gives the same segmentations.

Pieces never cross the start of a word, so the lattice is a chain of small ones. A task lays
out each distinct word once, keeps what it laid out for the texts that follow, and walks the
texts of a small block together. Characters outside the vocabulary are spelled in byte pieces; decoding gives back
the text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as t

from marketlens.llm.hashing import blocks, mix, slice_hashes, text_bytes

#: The model file that is read if no path is given, in the folder that TOKENIZER_DIR names; only the machine that plans the job needs it.
MODEL_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Words of more bytes are cut wherever no piece can cross, so that their parts are laid out side by side.
LONG_WORD = 32
#: Bytes of text walked together; their search takes some 100 times as much memory.
WALKED_BYTES = 400_000
#: A task forgets the words it has laid out once they have this many nodes, some 100 bytes each.
MOST_NODES = 2_500_000
#: No Gumbel noise exceeds this, as `_uniform` stays 2**-53 away from 1.
MOST_NOISE = 37.0
#: Weight of a byte piece. Only characters without a piece of their own are spelled in bytes.
BYTE_WEIGHT = 1e-5


@dataclass(frozen=True)
class Vocabulary:
    """The pieces' bytes by id, with a space for the word mark, their weights, and the ids of the 256 bytes."""

    pieces: tuple[bytes, ...]
    weights: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, path: str = MODEL_FILE) -> Vocabulary:
        """Read a SentencePiece model file.

        Merge models rank their pieces but give no probabilities, so a piece's weight falls
        with its rank as word frequencies do.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, weights, byte_ids = [b""] * size, np.zeros(size), np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                pieces[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = piece.replace("▁", " ").encode()
                weights[i] = 1 / (10 - model.get_score(i))
        return cls(tuple(pieces), weights / weights.sum(), byte_ids)


class Lattice:
    """The words seen so far with their pieces; made once per task.

    A word has one node per byte and one at its end. The edges that leave node i are
    `edges[i]` to `edges[i + 1]`; each has a `size` in bytes, a `piece`, the logarithm of its
    probability given the node (`log_chance`), and `upto`, the sum of these probabilities
    over the node's edges up to this one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = np.flatnonzero(vocabulary.weights)
        lengths = np.array([len(vocabulary.pieces[i]) for i in ids])
        self.by_length = {}
        self.likely = np.zeros(1 << 20, bool)
        #: Whether some piece holds a byte right before another one.
        self.joined = np.zeros((256, 256), bool)
        for length in np.unique(lengths):
            own = ids[lengths == length]
            data = np.frombuffer(b"".join(vocabulary.pieces[i] for i in own), np.uint8)
            hashes = slice_hashes(data, np.arange(len(own)) * length, np.arange(1, len(own) + 1) * length)
            order = np.argsort(hashes)
            self.by_length[int(length)] = hashes[order], own[order]
            self.likely[_short(_heads(data, np.arange(len(own)) * length), int(length))] = True
            table = data.reshape(-1, length)
            self.joined[table[:, :-1], table[:, 1:]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.edges, self.size, self.piece = np.zeros(1, np.int32), np.zeros(0, np.int8), np.zeros(0, np.int32)
        self.log_chance, self.upto = np.zeros(0), np.zeros(0)
        self.nodes = 0

    def first_nodes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first node of each word; words not seen before are laid out."""
        words, sample, kind = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.nodes > MOST_NODES:
            self._forget()
        at = np.searchsorted(self.words, words)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[at] != words) if len(self.words) else np.arange(len(words))
        if len(new):
            first = self._lay_out(data, starts[sample[new]], ends[sample[new]])
            self.words, self.first = np.insert(self.words, at[new], words[new]), np.insert(self.first, at[new], first)
        return self.first[np.searchsorted(self.words, words)][kind]

    def _lay_out(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Add the nodes and edges of words and return their first nodes."""
        lengths = ends - starts
        first = np.cumsum(lengths + 1) - (lengths + 1)
        word = np.repeat(np.arange(len(starts)), lengths)
        within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place, node, left = starts[word] + within, first[word] + within, lengths[word] - within
        heads = _heads(data, place)
        found = [self._matches(length, data, place, heads, node, left) for length in self.by_length]
        source, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        lead = (data[place] & 0xC0) != 0x80
        width = np.select([data[place] < 0x80, data[place] < 0xE0, data[place] < 0xF0], [1, 2, 3], 4)
        nodes = int(lengths.sum() + len(lengths))
        char_width = np.zeros(nodes, np.int64)
        char_width[node[lead]] = width[lead]
        whole = np.zeros(nodes, bool)
        whole[source[size == char_width[source]]] = True
        # A byte edge is needed where the character that the byte belongs to has no piece.
        char = np.maximum.accumulate(np.where(lead, np.arange(len(node)), 0)) if len(node) else node
        spelled = ~whole[node[char]]
        source = np.concatenate([source, node[spelled]])
        size = np.concatenate([size, np.ones(spelled.sum(), np.int64)])
        weight = np.concatenate([self.vocabulary.weights[piece], np.full(spelled.sum(), BYTE_WEIGHT)])
        piece = np.concatenate([piece, self.vocabulary.byte_ids[data[place[spelled]]]])
        order = np.argsort(source * 256 - size)
        source, size = source[order], size[order]
        distance = np.zeros(nodes, np.int64)
        distance[node] = left
        log_chance, upto = _chances(source, source + size, weight[order], distance)
        edges = np.append(0, np.cumsum(np.bincount(source, minlength=nodes)))
        known = self.edges[self.nodes]
        self.size, self.piece = _put(self.size, known, size), _put(self.piece, known, piece[order])
        self.log_chance, self.upto = _put(self.log_chance, known, log_chance), _put(self.upto, known, upto)
        self.edges = _put(self.edges, self.nodes, edges + known)
        first += self.nodes
        self.nodes += nodes
        return first

    def _matches(self, length: int, data: np.ndarray, place: np.ndarray, heads: np.ndarray, node: np.ndarray, left: np.ndarray) -> tuple:
        hashes, ids = self.by_length[length]
        fits = np.flatnonzero(left >= length)
        fits = fits[self.likely[_short(heads[fits], length)]]
        wanted = slice_hashes(data, place[fits], place[fits] + length)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        hit = hashes[at] == wanted
        return node[fits[hit]], np.full(hit.sum(), length), ids[at[hit]]

    def choose(self, node: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge out of each node, by chance."""
        edge = self.edges[node]
        behind = np.flatnonzero(self.upto[edge] <= uniform)
        while len(behind):
            edge[behind] += 1
            behind = behind[self.upto[edge[behind]] <= uniform[behind]]
        return edge


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """`array` with values from a place on; it grows by half at least, so that growing stays cheap."""
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.empty(len(values) + at // 2, array.dtype)])
    array[at : at + len(values)] = values
    return array


def _chances(source: np.ndarray, target: np.ndarray, weight: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`log_chance` and `upto` of edges sorted by source; `distance` is that of each node to the end of its word.

    An edge's probability is its share of the weights of all ways to the end, which are
    summed from the end back. Sums are kept as logarithms, as those of long words are tiny.
    """
    ways, log_weight = np.zeros(len(distance)), np.log(weight)
    far = distance[source]
    longest = int(far.max(initial=0))
    far = far.astype(np.min_scalar_type(longest))
    order = np.argsort(far, kind="stable")
    cuts = np.searchsorted(far[order], np.arange(1, longest + 2))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        edge = order[a:b]
        if len(edge):
            new = np.flatnonzero(np.diff(source[edge], prepend=-1))
            mass = log_weight[edge] + ways[target[edge]]
            most = np.maximum.reduceat(mass, new)
            share = np.exp(mass - np.repeat(most, np.diff(new, append=len(edge))))
            ways[source[edge[new]]] = most + np.log(np.add.reduceat(share, new))
    log_chance = log_weight + ways[target] - ways[source]
    chance = np.exp(log_chance)
    total = np.cumsum(chance)
    new = np.flatnonzero(np.diff(source, prepend=-1))
    last = np.append(new[1:], len(source)) - 1
    upto = np.minimum(total - np.repeat((total - chance)[new], last - new + 1), 1.0)
    upto[last] = 1.0
    return log_chance, upto


def _heads(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start on, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))[starts]


def _short(heads: np.ndarray, length: int) -> np.ndarray:
    """A 20-bit hash of the first eight bytes of slices of one length, to rule out most of them."""
    piece = heads & np.uint64((1 << 8 * min(length, 8)) - 1)
    return ((piece + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def _uniform(seed: np.ndarray, place: np.ndarray, use: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on a row's seed, a place in its text and a use."""
    bits = mix(seed ^ (place.astype(np.uint64) * np.uint64(64) + np.uint64(use)) * np.uint64(0x9E3779B97F4A7C15))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _words(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, each with the spaces before it; long ones in parts that no piece can link."""
    space = data == 32
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = space
    cut[1:-1] &= ~space[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(starts)
    long = np.flatnonzero(np.repeat(sizes > LONG_WORD, sizes))
    long = long[long > 0]
    apart = ~joined[data[long - 1], data[long]] & ((data[long] & 0xC0) != 0x80)
    cut[long[apart]] = True
    starts = np.flatnonzero(cut)
    return starts[:-1], starts[1:]


def segment(texts: pa.Array, seeds: np.ndarray, samples: int, lattice: Lattice) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled segmentations, as (piece ids, log probability, log inclusion score).

    A text with fewer segmentations than `samples` has all of them.
    """
    data, offsets = text_bytes(pa.array([" " + x if x else "" for x in texts.to_pylist()], pa.large_string()))
    if not len(data):
        none = (np.zeros(0, np.int64), 0.0, 0.0)
        return [[none] for _ in range(len(texts))]
    starts, ends = _words(data, offsets, lattice.joined)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    walk = _Walk(lattice, data, offsets, starts, ends, lattice.first_nodes(data, starts, ends), row, seeds)
    return walk.search(samples)


class _Walk:
    """The search over all texts of a block. A place is a byte of `data`; `path` has the edge taken there, or -1."""

    def __init__(self, lattice, data, offsets, starts, ends, nodes, row, seeds):
        self.lattice, self.offsets, self.starts, self.ends, self.row, self.seeds = lattice, offsets, starts, ends, row, seeds
        self.nodes = nodes
        self.shift, self.stop = np.repeat(nodes - starts, ends - starts), np.repeat(ends, ends - starts)
        self.size = len(data)

    def descend(self, path: np.ndarray, places: np.ndarray, use: int) -> None:
        """Choose edges by chance from each place to the end of its word."""
        lattice = self.lattice
        stop = self.stop[places]
        while len(places):
            row = self.row[places]
            edge = lattice.choose(places + self.shift[places], _uniform(self.seeds[row], places - self.offsets[row], use))
            path[places] = edge
            places = places + lattice.size[edge]
            going = places < stop
            places, stop = places[going], stop[going]

    def branches(self, path: np.ndarray, bound: np.ndarray, after: np.ndarray, use: int, wanted: int) -> tuple:
        """Untaken edges along the paths, from place `after` of each text on: their place, edge and perturbed bound.

        The `wanted` best ones of each text are among them. Probability falls along a path,
        so branches far behind the first few can't be among the best whatever their noise.
        """
        lattice = self.lattice
        taken = np.flatnonzero(path >= 0)
        log_chance = lattice.log_chance[path[taken]]
        before = np.cumsum(log_chance) - log_chance
        first = np.searchsorted(taken, self.offsets[:-1])
        row = self.row[taken]
        before -= np.append(before, 0.0)[first][row]
        node = taken + self.shift[taken]
        count = lattice.edges[node + 1] - lattice.edges[node]
        open_ = np.flatnonzero((taken >= after[row]) & (count > 1))
        taken, before, node, count, row = taken[open_], before[open_], node[open_], count[open_], row[open_]
        leading = np.arange(len(row)) - np.searchsorted(row, np.arange(len(bound)))[row] < wanted

        def opened(some: np.ndarray) -> tuple:
            return self._opened(path, bound, taken[some], before[some], node[some], count[some], use)

        place, edge, value = opened(leading)
        least = np.full(len(bound), np.inf)
        if len(place):
            new = np.flatnonzero(np.diff(place, prepend=-1))
            np.minimum.at(least, self.row[place[new]], np.maximum.reduceat(value, new))
        more = opened(~leading & (before + MOST_NOISE >= least[row]))
        return tuple(np.concatenate(x) for x in zip((place, edge, value), more, strict=True))

    def _opened(self, path: np.ndarray, bound: np.ndarray, taken: np.ndarray, before: np.ndarray, node: np.ndarray, count: np.ndarray, use: int) -> tuple:
        """The untaken edges at some places of the paths. `before` is the path's log probability up to each."""
        lattice = self.lattice
        rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        edge = np.repeat(lattice.edges[node], count) + rank
        place, before = np.repeat(taken, count), np.repeat(before, count)
        other = edge != path[place]
        edge, place, before, rank = edge[other], place[other], before[other], rank[other]
        row = self.row[place]
        mass = before + lattice.log_chance[edge]
        noise = -np.log(_uniform(self.seeds[row] ^ mix(rank.astype(np.uint64) + np.uint64(7)), place - self.offsets[row], use))
        # A Gumbel variable at `mass` that is known to lie below the bound of the path.
        gap = np.maximum(mass - bound[row], -700.0)
        value = mass - np.log(np.exp(np.minimum(gap, 700.0)) + noise)
        return place, edge, np.minimum(value, bound[row])

    def search(self, samples: int) -> list:
        """The best paths of every text in the order of their perturbed log probability."""
        texts = len(self.offsets) - 1
        path = np.full(self.size, -1, np.int64)
        self.descend(path, self.starts[self.starts < self.size], 0)
        bound = -np.log(-np.log(_uniform(self.seeds, np.full(texts, -1), 1)))
        after, live = self.offsets[:-1].copy(), np.ones(texts, bool)
        paths, pool = [(path, live)], []
        for number in range(1, samples + 1):
            place, edge, value = self.branches(path, bound, after, 3 * number, samples - number + 1)
            keep = live[self.row[place]]
            pool.append((place[keep], edge[keep], value[keep], np.full(keep.sum(), number - 1)))
            place, edge, value, origin = (np.concatenate(x) for x in zip(*pool, strict=True))
            best = np.full(texts, -np.inf)
            np.maximum.at(best, self.row[place], value)
            if number == samples:
                break
            chosen = np.flatnonzero(value == best[self.row[place]])
            chosen = chosen[np.unique(self.row[place[chosen]], return_index=True)[1]]
            path, live, after = self._continued(paths, place[chosen], edge[chosen], origin[chosen], 3 * number + 1)
            paths.append((path, live))
            bound = best
            left = np.ones(len(place), bool)
            left[chosen] = False
            pool = [(place[left], edge[left], value[left], origin[left])]
        return self._told(paths, best)

    def _continued(self, paths: list, place: np.ndarray, edge: np.ndarray, origin: np.ndarray, use: int) -> tuple:
        """Paths that follow an earlier one to a place, take another edge there and go on by chance."""
        texts = len(self.offsets) - 1
        branch, source = np.full(texts, self.size), np.zeros(texts, np.int64)
        branch[self.row[place]], source[self.row[place]] = place, origin
        live = branch < self.size
        path = np.full(self.size, -1, np.int64)
        every = np.arange(self.size)
        for number, (earlier, _) in enumerate(paths):
            same = live[self.row] & (source[self.row] == number) & (every < branch[self.row])
            path[same] = earlier[same]
        path[place] = edge
        go_on = place + self.lattice.size[edge]
        inside = go_on < self.stop[place]
        later = self.starts[live[self.row[self.starts]] & (self.starts > branch[self.row[self.starts]])]
        self.descend(path, np.concatenate([go_on[inside], later]), use)
        after = np.where(live, branch + 1, self.size)
        return path, live, after

    def _told(self, paths: list, rest: np.ndarray) -> list:
        """Cut the paths into texts. `rest` has the bound of the best path that was left out."""
        told: list[list] = [[] for _ in range(len(self.offsets) - 1)]
        for path, live in paths:
            taken = np.flatnonzero(path >= 0)
            cuts = np.searchsorted(taken, self.offsets)
            ids = self.lattice.piece[path[taken]]
            total = np.append(0.0, np.cumsum(self.lattice.log_chance[path[taken]]))
            score = total[cuts[1:]] - total[cuts[:-1]]
            gap = np.clip(score - rest, -700.0, 30.0)
            inclusion = np.where(gap > -30, np.log(-np.expm1(-np.exp(gap))), score - rest)
            for i in np.flatnonzero(live):
                told[i].append((ids[cuts[i] : cuts[i + 1]], float(score[i]), float(min(inclusion[i], 0.0))))
        return told


def encode(docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, key: str = "doc_id") -> DataFrame:
    """Up to `samples` distinct segmentations of every text, one row each.

    Columns: `key`, `sample` (0, 1, ...), `pieces` (the ids as little-endian 16-bit numbers),
    `n_pieces`, `log_probability` and `log_inclusion` (the logarithm of the chance that the
    segmentation is among those sampled, given the best one left out). A null or empty text
    has one segmentation, without pieces. Rows that are equal in key and text get equal ones.
    """
    return _with_seeds(docs, key).mapInArrow(_encoded(vocabulary, samples, key), _encoded_schema(docs, key))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`encoded` with the `text` that its `pieces` spell; null pieces give a null text."""
    encoded = encoded.drop("text")
    return encoded.mapInArrow(_decoded(vocabulary), _with_text(encoded.schema))


def round_trip(docs: DataFrame, vocabulary: Vocabulary, samples: int = 2, key: str = "doc_id") -> DataFrame:
    """What `decode` gives for `encode`, in one pass, so that each task needs only one Python worker."""
    encoded, decoded = _encoded(vocabulary, samples, key), _decoded(vocabulary)
    return _with_seeds(docs, key).mapInArrow(lambda batches: decoded(encoded(batches)), _with_text(_encoded_schema(docs, key)))


def _with_seeds(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(key, "text", F.xxhash64(key).alias("seed"))


def _encoded_schema(docs: DataFrame, key: str) -> t.StructType:
    return t.StructType([
        docs.schema[key], t.StructField("sample", t.IntegerType()), t.StructField("pieces", t.BinaryType()), t.StructField("n_pieces", t.IntegerType()),
        t.StructField("log_probability", t.DoubleType()), t.StructField("log_inclusion", t.DoubleType()),
    ])


def _with_text(schema: t.StructType) -> t.StructType:
    return t.StructType([*schema.fields, t.StructField("text", t.StringType())])


def _encoded(vocabulary: Vocabulary, samples: int, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    if len(vocabulary.pieces) > 1 << 16:
        raise ValueError("piece ids must fit in 16 bits")
    names = [key, "sample", "pieces", "n_pieces", "log_probability", "log_inclusion"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        for batch in batches:
            for block in blocks(batch, "text", WALKED_BYTES):
                seeds = block.column("seed").to_numpy().view(np.uint64)
                found = segment(block.column("text"), seeds, samples, lattice)
                flat = [(row, number, *one) for row, several in enumerate(found) for number, one in enumerate(several)]
                row, number, ids, probability, inclusion = zip(*flat, strict=True)
                yield pa.RecordBatch.from_arrays([
                    block.column(key).take(pa.array(row)), pa.array(number, pa.int32()), pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary()),
                    pa.array([len(x) for x in ids], pa.int32()), pa.array(probability), pa.array(inclusion),
                ], names=names)

    return run


def _decoded(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    pieces = vocabulary.pieces

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else b"".join([pieces[i] for i in np.frombuffer(x, "<u2").tolist()])[1:].decode() for x in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return run
