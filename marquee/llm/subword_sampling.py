"""Distinct sampled segmentations of texts into SentencePiece ids, and decoding.

The pieces of a vocabulary that match a text form a lattice; every path through it spells the
text. Pieces are weighted by rank (the n-th piece with 1/n), which gives every path a
probability. Gumbel top-k draws ``k`` different paths without replacement: the set of all paths
gets a perturbed score, and an A-star search always opens the set with the highest one. Opening a
set follows one path to the end, which inherits the score; at each step the paths that turn off
there become sets of their own, with scores drawn below it.

Pieces never cross the start of a new word, so the lattice is built once for each distinct word
that a worker meets. Long words, as in scripts without spaces, are cut wherever no piece reaches
across. Random numbers depend only on the row's key, the sample and the place in the text, so a row
gets the same samples in every run and on every cluster.
"""

from __future__ import annotations

import copy
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.worker import once_per_worker

SAMPLES = 2
BATCH_CHARS = 1 << 19   # characters of texts that are sampled together
MAX_CHARS = 1_000_000    # characters of words whose lattices a worker keeps from batch to batch

LONG_WORD = 24          # characters from which a word is cut where no piece reaches across

_SPACE = "▁"
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on ``seed`` and ``place`` alone."""
    x = (seed + place.astype(np.uint64) * _ODD).astype(np.uint64)
    for shift in (30, 27, 31):
        x = (x ^ (x >> np.uint64(shift))) * _MIX
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def kinds(pieces: list[str]) -> np.ndarray:
    """The kind of each character: 0 for the space, and 1 or 2 for others. No piece mixes these two.

    Most vocabularies keep letters apart from other signs; there "end." is two words, so that far
    fewer distinct words make up a text.
    """
    out = np.ones(0x110000, np.uint8)
    out[ord(" ")] = 0
    letters = {c for piece in pieces for c in piece if c.isalpha()}
    if all(len({c in letters for c in piece.lstrip(" ")}) < 2 for piece in pieces):
        out[[ord(c) for c in letters]] = 2
    return out


class Vocabulary:
    """Pieces of a SentencePiece model with byte fallback, for looking up parts of texts."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i).replace(_SPACE, " ") for i in ids]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.longest = max(map(len, pieces))
        self.kinds = kinds(pieces)
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int64)[order]
        # Most parts of texts are no pieces; a look at one of a million marks tells for nearly all of them.
        self.marks = np.zeros(1 << 20, bool)
        self.marks[hashes * _MIX >> np.uint64(44)] = True
        # Ids follow the order of merges, from frequent to rare.
        self.weights = -np.log(1.0 + np.argsort(np.argsort(self.ids)))
        self.byte_weight = -np.log(1.0 + len(ids))

    def _hash(self, piece: str) -> np.uint64:
        total = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in piece:
                total = total * _ODD + np.uint64(ord(c) + 1)
        return total

    def words(self, chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where words begin in the characters of texts, which begin at ``texts``. No piece crosses a word's start."""
        kind = self.kinds[chars]
        first = np.append(True, (kind[1:] != kind[:-1]) & (kind[:-1] != 0))
        first[texts] = True
        begins = np.flatnonzero(first)
        ends = np.append(begins[1:], len(chars))
        long = np.flatnonzero(ends - begins > LONG_WORD)
        if not len(long):
            return begins
        inner = [a + self.cuts(chars[a:b]) for a, b in zip(begins[long].tolist(), ends[long].tolist())]
        return np.sort(np.concatenate([begins, *inner]))

    def cuts(self, word: np.ndarray) -> np.ndarray:
        """The places inside ``word`` where no piece reaches across; cutting there leaves its paths as they are."""
        hashes, reach = np.zeros(len(word), np.uint64), np.arange(1, len(word) + 1)
        for size in range(min(self.longest, len(word))):
            at = np.arange(len(word) - size)
            hashes[at] = hashes[at] * _ODD + word[at + size] + np.uint64(1)
            known = at[self.find(hashes[at]) >= 0]
            reach[known] = known + size + 1
        furthest = np.maximum.accumulate(reach)
        return np.flatnonzero(furthest[:-1] == np.arange(1, len(word))) + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash in ``ids``, or -1."""
        out = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.marks[hashes * _MIX >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        known = self.hashes[at] == hashes[likely]
        out[likely[known]] = at[known]
        return out


class Lattice:
    """The lattices of many words at once, over their characters in one row.

    Its edges are the pieces that match. ``size`` is an edge's length less 1, ``piece`` its place in
    the vocabulary, -1 for a character spelt in bytes, and ``log_chance`` the probability that a
    path at the edge's character takes it. Characters are numbered (``rank``) in the order of
    their edges, and ``upto`` adds to that number the probability of the edges so far, so
    that a random number picks the first edge that reaches it. ``first`` is each character's first edge.
    """

    def __init__(self, vocabulary: Vocabulary, chars: np.ndarray, lengths: np.ndarray):
        self.vocabulary = vocabulary
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.chars = chars
        n = len(self.chars)
        left = np.repeat(self.ends, lengths) - np.arange(n)
        # Characters are numbered from the ends of the words backwards.
        at = np.argsort(left.astype(np.int16) if lengths.max() < 1 << 15 else left, kind="stable")
        by_rank, distance = at, left[at]
        self.rank = np.empty(n, np.int64)
        self.rank[at] = np.arange(n)
        hashes = np.zeros(n, np.uint64)
        found_at = []
        for size in range(min(vocabulary.longest, int(lengths.max()))):
            at = at[left[at] > size]
            hashes[at] = hashes[at] * _ODD + self.chars[at + size] + np.uint64(1)
            found = vocabulary.find(hashes[at])
            # A character without a piece of its own is spelt in bytes.
            known = np.flatnonzero(found >= 0) if size else np.arange(n)
            found_at.append((at[known], found[known]))
        # Edges of one character stand side by side, the shortest first.
        counts = np.bincount(np.concatenate([self.rank[here] for here, _ in found_at]), minlength=n)
        firsts = np.cumsum(counts) - counts
        free = firsts.copy()
        origin, size, piece = np.empty((3, int(counts.sum())), np.int64)
        for length, (here, found) in enumerate(found_at):
            rank = self.rank[here]
            slot = free[rank]
            free[rank] += 1
            origin[slot], size[slot], piece[slot] = here, length, found
        width = 1 + (self.chars[origin] > 0x7F) + (self.chars[origin] > 0x7FF) + (self.chars[origin] > 0xFFFF)
        weight = np.where(piece < 0, vocabulary.byte_weight * width, vocabulary.weights[piece])
        # Weight of all paths from each character to the end of its word.
        total = np.zeros(n + 1)
        bounds = np.flatnonzero(np.diff(distance, prepend=0, append=0))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            e = slice(int(firsts[a]), int(firsts[b]) if b < len(firsts) else len(origin))
            weight[e] += np.where(size[e] + 1 < distance[a], total[origin[e] + size[e] + 1], 0)
            here = firsts[a:b] - firsts[a]
            best = np.maximum.reduceat(weight[e], here)
            total[by_rank[a:b]] = best + np.log(np.add.reduceat(np.exp(weight[e] - np.repeat(best, counts[a:b])), here))
        self.log_chance = weight - total[origin]
        self.origin, self.size, self.piece = origin.astype(np.int32), size.astype(np.int8), piece.astype(np.int32)
        so_far = np.cumsum(np.exp(self.log_chance))
        within = so_far - np.repeat(so_far[firsts] - np.exp(self.log_chance[firsts]), counts)
        self.upto = np.repeat(np.arange(n), counts) + np.minimum(within, 1)
        self.upto[firsts + counts - 1] = np.arange(1, n + 1)
        self.first = firsts

    def joined(self, other: "Lattice") -> "Lattice":
        """This lattice with the words of ``other`` after its own."""
        both, n = copy.copy(self), len(self.chars)
        shifts = {"starts": n, "ends": n, "chars": 0, "log_chance": 0, "origin": n, "size": 0, "piece": 0, "rank": n, "upto": n,
                  "first": len(self.origin)}
        for name, shift in shifts.items():
            mine, more = getattr(self, name), getattr(other, name)
            setattr(both, name, np.concatenate([mine, (more + shift).astype(mine.dtype) if shift else more]))
        return both

    def walk(self, at: np.ndarray, ends: np.ndarray, seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path for each word from the character ``at`` to its end: (words, edges), in order.

        ``places`` are the characters' places in their texts.
        """
        word = np.arange(len(at))
        words, edges = [], []
        while len(at):
            rank = self.rank[at]
            pick, edge = rank + uniform(seeds, places), self.first[rank]
            behind = np.flatnonzero(self.upto[edge] < pick)
            while len(behind):
                edge[behind] += 1
                behind = behind[self.upto[edge[behind]] < pick[behind]]
            words.append(word)
            edges.append(edge)
            step = self.size[edge].astype(np.int64) + 1
            at, places = at + step, places + step
            more = at < ends
            at, places, ends, seeds, word = at[more], places[more], ends[more], seeds[more], word[more]
        if not words:
            return (np.zeros(0, np.int64),) * 2
        found = np.concatenate(words)
        order = np.argsort(found, kind="stable")
        return found[order], np.concatenate(edges)[order]

    def others(self, edge: int, barred: tuple[int, ...]) -> tuple[int, np.ndarray]:
        """The first edge of the same character, and the chances of all of them without those ``barred``."""
        rank = int(self.rank[self.origin[edge]])
        first = int(self.first[rank])
        chances = np.exp(self.log_chance[first:int(self.first[rank + 1]) if rank + 1 < len(self.first) else None])
        chances[[e - first for e in barred]] = 0
        return first, chances

    def ids(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary ids of edges, and how many each edge has."""
        found = self.piece[edges]
        counts = np.ones(len(edges), np.int64)
        odd = np.flatnonzero(found < 0)
        if not len(odd):
            return self.vocabulary.ids[found], counts
        # A character without a piece is spelt in bytes.
        spelt = [chr(c).encode("utf-8", "replace") for c in self.chars[self.origin[edges[odd]]].tolist()]
        counts[odd] = [len(b) for b in spelt]
        out = np.repeat(self.vocabulary.ids[found], counts)
        firsts = (np.cumsum(counts) - counts)[odd]
        out[_ranges(firsts, firsts + counts[odd])] = self.vocabulary.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        return out, counts


class Lattices:
    """The lattices of all words that a worker has seen of late."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = pa.array([], pa.binary())      # words, as UTF-32
        self.all: Lattice | None = None

    def places(self, texts: list[str]) -> list[np.ndarray]:
        """The places of each text's words in ``all``, which is made or extended to hold them. No text may be empty."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        begins = self.vocabulary.words(chars, starts)
        bounds = (np.append(begins, len(chars)) * 4).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(chars)]).dictionary_encode()
        met = words.dictionary
        places = pc.index_in(met, value_set=self.known)      # null for new words
        if self.all and len(self.all.chars) + (pc.sum(pc.binary_length(met.filter(places.is_null()))).as_py() or 0) // 4 > MAX_CHARS:
            self.known, self.all = self.known[:0], None
            places = pa.nulls(len(met), pa.int32())
        new = met.filter(places.is_null())
        if len(new):
            added = Lattice(self.vocabulary, np.frombuffer(b"".join(new.to_pylist()), "<u4"),
                            pc.binary_length(new).to_numpy().astype(np.int64) // 4)
            self.all = self.all.joined(added) if self.all else added
            places = pc.replace_with_mask(places, places.is_null(), pa.array(np.arange(len(new), dtype=np.int32) + len(self.known)))
            self.known = pa.concat_arrays([self.known, new])
        return np.split(places.to_numpy().astype(np.int64)[words.indices.to_numpy()], np.searchsorted(begins, starts[1:]))


class Path:
    """One sampled path through a text's lattice: its edges in order."""

    __slots__ = ("edges", "log_chances", "before", "score")

    def __init__(self, edges: np.ndarray, log_chances: np.ndarray, score: float):
        self.edges, self.log_chances, self.score = edges, log_chances, score
        self.before = np.cumsum(log_chances) - log_chances


class Search:
    """The A-star search of one text: the sets of paths still to open, and the paths found."""

    __slots__ = ("seed", "frontier", "entered", "found")

    def __init__(self, seed: int):
        self.seed, self.found, self.entered = seed, [], 1
        score = -np.log(-np.log(float(uniform(np.array([self.fresh(0)]), np.array([1 << 40]))[0])))
        # Perturbed score, order of entry, path that the set turns off, step, barred edges.
        self.frontier: list[tuple[float, int, Path | None, int, tuple[int, ...]]] = [(-score, 0, None, 0, ())]

    def fresh(self, n: int) -> np.uint64:
        return np.uint64(xxhash.xxh3_64_intdigest(n.to_bytes(8, "little"), seed=self.seed))

    def add(self, score: float, path: Path, step: int, barred: tuple[int, ...]) -> None:
        heapq.heappush(self.frontier, (-score, self.entered, path, step, barred))
        self.entered += 1


def _ranges(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The whole numbers from each ``first`` to before its ``stop``, one range after another."""
    sizes = stop - first
    ends = np.cumsum(sizes)
    return np.repeat(first - (ends - sizes), sizes) + np.arange(int(ends[-1]))


def sample_paths(lattice: Lattice, texts: list[np.ndarray], seeds: list[int], k: int) -> list[list[tuple[Path, float, float]]]:
    """``k`` distinct paths of each text, best perturbed score first, with their log probability
    and log inclusion probability. A text with fewer paths gives all it has.

    ``texts`` holds the places of each text's words in the lattice. All texts open their next set
    at the same time, so that one call walks through all of them.
    """
    words = np.concatenate(texts)
    starts, ends = lattice.starts[words], lattice.ends[words]
    text_stops = np.cumsum([len(t) for t in texts])
    text_starts = text_stops - [len(t) for t in texts]
    offsets = np.cumsum(ends - starts) - (ends - starts)      # places of the words in their texts
    offsets -= np.repeat(offsets[text_starts], text_stops - text_starts)

    searches = [Search(seed) for seed in seeds]
    for opened in range(1, k + 1):
        todo = [(t, s, heapq.heappop(s.frontier)) for t, s in enumerate(searches) if s.frontier]
        if not todo:
            break
        salts = np.array([s.fresh(opened) for _, s, _ in todo], np.uint64)
        first_word, heads = text_starts[[t for t, _, _ in todo]], {}
        first_char, first_place = starts[first_word].copy(), offsets[first_word].copy()
        for i, (t, _, (_, _, parent, step, barred)) in enumerate(todo):
            if parent is None:
                continue
            # Another piece at this step, then a fresh path to the end.
            first, chances = lattice.others(int(parent.edges[step]), barred)
            sums = np.cumsum(chances)
            edge = first + int((sums < float(uniform(salts[i:i + 1], np.array([1 << 41]))[0]) * sums[-1]).sum())
            length = int(lattice.size[edge]) + 1
            at = int(lattice.origin[edge]) + length
            place = int(lattice.size[parent.edges[:step]].sum(dtype=np.int64)) + step
            word = text_starts[t] + int(np.searchsorted(offsets[text_starts[t]:text_stops[t]], place, side="right")) - 1
            if at >= ends[word]:
                word += 1
                first_char[i], first_place[i] = (starts[word], offsets[word]) if word < text_stops[t] else (0, 0)
            else:
                first_char[i], first_place[i] = at, place + length
            first_word[i] = word
            heads[i] = np.append(parent.edges[:step], edge)

        stops = text_stops[[t for t, _, _ in todo]]
        counts = stops - first_word
        rows = _ranges(first_word, stops) if counts.any() else np.zeros(0, np.int64)
        begin, places = starts[rows], offsets[rows]
        fronts = (np.cumsum(counts) - counts)[counts > 0]
        begin[fronts], places[fronts] = first_char[counts > 0], first_place[counts > 0]
        walked, edges = lattice.walk(begin, ends[rows], np.repeat(salts, counts), places)
        bounds = np.searchsorted(walked, np.concatenate([[0], np.cumsum(counts)]))
        log_chances = lattice.log_chance[edges]
        for i, (_, search, (negative, _, _, _, _)) in enumerate(todo):
            part = slice(bounds[i], bounds[i + 1])
            mine, logs = edges[part], log_chances[part]
            if i in heads:
                mine, logs = np.concatenate([heads[i], mine]), np.concatenate([lattice.log_chance[heads[i]], logs])
            search.found.append(Path(mine, logs, -negative))
        _split(lattice, todo, salts, k - opened + 1)
    return [_weighted(s) for s in searches]


def _split(lattice: Lattice, todo: list[tuple], salts: np.ndarray, wanted: int) -> None:
    """Part what is left of each opened set by the step at which its paths leave the one just found.

    The ``wanted`` best parts enter each text's frontier: no more sets can still be opened, and one
    more tells the threshold.
    """
    paths = [search.found[-1] for _, search, _ in todo]
    steps = [entry[3] for _, _, entry in todo]
    logs = np.concatenate([p.log_chances[step:] for p, step in zip(paths, steps)])
    before = np.concatenate([p.before[step:] for p, step in zip(paths, steps)])
    sizes = np.array([len(p.edges) - step for p, step in zip(paths, steps)])
    stops = np.cumsum(sizes)
    starts = stops - sizes
    rest = -np.expm1(np.minimum(logs, 0))
    barred = []
    for start, path, (_, _, entry) in zip(starts.tolist(), paths, todo):
        step = entry[3]
        barred.append((*entry[4], int(path.edges[step])))
        if entry[4]:
            rest[start] = lattice.others(barred[-1][-1], barred[-1])[1].sum()
    still_open = rest > 1e-12
    mass = before + np.log(np.where(still_open, rest, 1))
    score = np.repeat([p.score for p in paths], sizes)
    noise = -np.log(uniform(np.repeat(salts, sizes), (1 << 42) + np.arange(len(logs)) - np.repeat(starts, sizes)))
    # Gumbel scores around the sets' masses, drawn below the score of the set they came from.
    scores = np.where(still_open, mass - np.log(np.exp(np.minimum(mass - score, 700)) + noise), -np.inf)
    for _ in range(wanted):
        best = np.maximum.reduceat(scores, starts)
        at = np.flatnonzero(scores == np.repeat(best, sizes))
        at = at[np.searchsorted(at, starts)]
        for i in np.flatnonzero(best > -np.inf).tolist():
            step = int(at[i] - starts[i])
            entry = barred[i] if step == 0 else (int(paths[i].edges[steps[i] + step]),)
            todo[i][1].add(float(best[i]), paths[i], steps[i] + step, entry)
        scores[at] = -np.inf


def _weighted(search: Search) -> list[tuple[Path, float, float]]:
    """The paths found, with the probability of each and that of its score passing the best one left outside."""
    threshold = -search.frontier[0][0] if search.frontier else -math.inf
    out = []
    for path in search.found:
        log_p = float(path.log_chances.sum())
        x = log_p - threshold
        out.append((path, log_p, 0.0 if x > 50 else x if x < -30 else math.log(-math.expm1(-math.exp(x)))))
    return out


SAMPLE_TYPE = "array<struct<ids:array<int>,log_prob:double,log_inclusion:double,restores_text:boolean>>"
_ARROW_SAMPLE = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64()),
                           ("restores_text", pa.bool_())])


def sample_segmentations(text: Column, key: Column, model_file: str, k: int = SAMPLES, seed: int = 0) -> Column:
    """Up to ``k`` distinct segmentations of a whole text, as an array of structs.

    Each has its ``ids``, ``log_prob`` and ``log_inclusion``, the log probabilities of the path and
    of its being among the ``k``; ``restores_text`` tells whether the ids decode to the text. As with the model's own encoder, a space goes before the text.
    Null counts as empty; an empty text has one sample, the space alone. Rows with equal keys and
    texts get equal samples, and a null key counts as a key of its own.
    """

    def sample(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = once_per_worker(("lattices", model_file), lambda: Lattices(Vocabulary(model_file)))
        spellings = once_per_worker(("spellings", model_file), lambda: _spellings(model_file))
        for texts, keys in arrays:
            chunks, held, size = [], [], 0
            for value, name in zip(texts, keys):
                held.append((" " + (value.as_py() or ""), name.as_py()))
                size += len(held[-1][0])
                if size >= BATCH_CHARS:
                    chunks.append(_sample_batch(lattices, spellings, held, k, seed))
                    held, size = [], 0
            if held:
                chunks.append(_sample_batch(lattices, spellings, held, k, seed))
            yield pa.concat_arrays(chunks) if chunks else pa.array([], pa.list_(_ARROW_SAMPLE))

    return F.arrow_udf(sample, SAMPLE_TYPE)(text, key.cast("string"))


def _sample_batch(lattices: Lattices, spellings: pa.Array, rows: list[tuple[str, str | None]], k: int, seed: int) -> pa.Array:
    texts = lattices.places([text for text, _ in rows])
    lattice = lattices.all
    samples = sample_paths(lattice, texts, [xxhash.xxh3_64_intdigest(repr((seed, key)).encode()) for _, key in rows], k)
    flat = [sample for text in samples for sample in text]
    ids, per_piece = lattice.ids(np.concatenate([p.edges for p, _, _ in flat]))
    piece_bounds = np.cumsum([0, *(len(p.edges) for p, _, _ in flat)])
    bounds = np.concatenate([[0], np.cumsum(per_piece)])[piece_bounds].astype(np.int32)
    paths = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32)))
    wanted = pa.array([text.encode() for text, _ in rows], pa.binary()).take(
        pa.array(np.repeat(np.arange(len(rows)), [len(found) for found in samples])))
    structs = pa.StructArray.from_arrays(
        [paths, pa.array([log_p for _, log_p, _ in flat]), pa.array([inclusion for _, _, inclusion in flat]),
         pc.equal(_spell(paths, spellings), wanted)],
        fields=list(_ARROW_SAMPLE))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, samples)]).astype(np.int32)), structs)


def _spellings(model_file: str) -> pa.Array:
    """The bytes that each id of a vocabulary stands for; none for control ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return pa.array([
        b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(model.get_piece_size())], pa.binary())


def _spell(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    """The bytes that each list of ids spells."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    pieces = spellings.take(ids.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), pieces), b"")


def decode_ids(ids: Column, model_file: str) -> Column:
    """The text that ``ids`` spell, without the space that encoding puts before it; null for null.

    Bytes that are no UTF-8 become replacement characters.
    """

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spellings = once_per_worker(("spellings", model_file), lambda: _spellings(model_file))
        for array in arrays:
            texts = _spell(array, spellings)
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([x.decode(errors="replace") for x in texts.to_pylist()], pa.string())
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
            yield pc.if_else(array.is_valid(), texts, pa.scalar(None, pa.string()))

    return F.arrow_udf(decode, "string")(ids)
