"""N-best segmentation of texts into the pieces of a SentencePiece model, and its exact reverse.

The pieces of a text form a lattice. A forward Viterbi pass gives every position the best score
of the text before it. An A* search from the end back to the start then uses these scores as
its estimate of what remains; as they are exact, it meets the segmentations best first.

The model file ranks its pieces by use. A piece's log-probability follows from its rank by
Zipf's law. Characters without a piece are written as bytes.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.texts import slices

SPACE = "▁"
#: Words whose segmentations a worker remembers, besides as many older ones.
HELD_WORDS = 100_000
#: Words of at most so many letters are segmented together, so many at once; longer ones by themselves.
SHORT = 48
TOGETHER = 4096


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as a row of 32-bit numbers, which takes less memory than a list and is joined faster."""
    return array("i", ids).tobytes()


class _Held(dict):
    """The best segmentations of the words met so far; a new word's is found when it is asked for.

    Each is held as score, packed ids, how much the second best loses, and whether it decodes to the word.
    """

    def __init__(self, pieces: Pieces, older: dict):
        self.pieces, self.older = pieces, older
        # A space sign of the text itself is written as bytes; None stands for it.
        self[None] = 3 * pieces.unseen, _packed(pieces.bytes[b] for b in SPACE.encode()), math.inf, True

    def __missing__(self, word: str) -> tuple[float, bytes, float, bool]:
        way = self.older.get(word)
        if way is None:
            score, ids, loss = self.pieces.best_way(word)
            way = score, _packed(ids), loss, self.pieces.spells(ids, word)
        self[word] = way
        return way


class Pieces:
    """The pieces of a model with their scores, as (ids, score) by text."""

    def __init__(self, model: bytes, best: int = 2):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [processor.id_to_piece(i) for i in range(len(processor))]
        self.bytes = {int(self.names[i][1:-1], 16): i for i in range(len(processor)) if processor.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so texts would not decode exactly")
        self.values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.plain = [self.values.get(i) or name.replace(SPACE, " ").encode() for i, name in enumerate(self.names)]
        normal = [i for i in range(len(processor)) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        normal.sort(key=lambda i: (-processor.get_score(i), i))
        total = math.log(sum(1 / (rank + 2) for rank in range(len(normal) + 1)))
        self.table: dict[str, tuple[tuple[int, ...], float] | None] = {self.names[i]: ((i,), -math.log(rank + 2) - total) for rank, i in enumerate(normal)}
        self.unseen = -math.log(len(normal) + 2) - total
        for name in [self.names[i] for i in normal]:
            for end in range(1, len(name)):
                self.table.setdefault(name[:end], None)  # the start of a longer piece
        if any(SPACE in self.names[i].lstrip(SPACE) for i in normal):
            raise ValueError("pieces that go on after a space are not supported")
        # No piece goes on after a space, and none has one of these marks right behind a letter,
        # so words can be cut apart at both without changing any segmentation.
        marks = {m for i in normal for m in re.findall(r"[\W\d_]", self.names[i])} - {SPACE}
        marks -= {m for i in normal for m in re.findall(r"(?<=[^\W\d_])[\W\d_]", self.names[i])}
        letters = f"{SPACE}*+[^\\W\\d_]++(?=[{re.escape(''.join(sorted(marks)))}])|" if marks else ""
        self.cut = re.compile(f"{letters}{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.best = best
        self.held = _Held(self, {})
        # The starts of pieces as a tree: where each letter leads from each of them.
        nodes = {"": 0} | {name: k for k, name in enumerate(self.table, 1)}
        steps = np.array([nodes[name[:-1]] << 21 | ord(name[-1]) for name in self.table], np.int64)
        order = np.argsort(steps)
        self.steps, self.leads = steps[order], np.arange(1, len(steps) + 1)[order]
        whole = [(-1, -math.inf) if piece is None else (piece[0][0], piece[1]) for piece in self.table.values()]
        self.node_ids, self.node_scores = np.array([(-1, -math.inf), *whole]).T

    def lattice(self, word: str) -> tuple[list[float], list[list[tuple[float, int, tuple]]]]:
        """The best score up to each position, and the pieces that end there: (score so far, start, piece)."""
        n, table = len(word), self.table
        scores, ends = [-math.inf] * (n + 1), [[] for _ in range(n + 1)]
        scores[0] = 0.0
        for start in range(n):
            base, found = scores[start], False
            for end in range(start + 1, n + 1):
                piece = table.get(word[start:end], self)
                if piece is self:
                    break
                if piece is not None:
                    found = found or end == start + 1
                    score = base + piece[1]
                    ends[end].append((score, start, piece))
                    if score > scores[end]:
                        scores[end] = score
            if not found:
                raw = word[start].encode()
                score = self.unseen * len(raw)
                ends[start + 1].append((base + score, start, (tuple(self.bytes[b] for b in raw), score)))
                scores[start + 1] = max(scores[start + 1], base + score)
        return scores, ends

    def segment(self, word: str) -> tuple[tuple[float, tuple[int, ...]], ...]:
        """The best segmentations of a word, best first, as (score, ids)."""
        scores, ends = self.lattice(word)
        waiting = [(-scores[-1], 0, len(word), 0.0, None)]
        done, made = [], 0
        while waiting and len(done) < self.best:
            estimate, _, at, tail, path = heapq.heappop(waiting)
            while at:  # the best way on keeps the estimate, so it needs no queue
                own = ends[at]
                best = max(own) if len(own) > 1 else own[0]
                for way in own:
                    if way is not best:
                        made += 1
                        heapq.heappush(waiting, (-(tail + way[0]), made, way[1], tail + way[2][1], (way[2][0], path)))
                _, at, piece = best
                tail += piece[1]
                path = (piece[0], path)
            ids: list[int] = []
            while path is not None:
                ids += path[0]
                path = path[1]
            done.append((-estimate, tuple(ids)))
        return tuple(done)

    def best_way(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of a word's best segmentation, and how much the second best loses.

        The second best leaves the best one at a single position, so its loss is the smallest
        difference there between the two best scores of the forward pass.
        """
        n, get = len(word), self.table.get
        scores, seconds, back = [-math.inf] * (n + 1), [-math.inf] * (n + 1), [None] * (n + 1)
        scores[0] = 0.0
        for start in range(n):
            base = scores[start]
            end = start + 1
            piece = get(word[start], self)
            longer = piece is not self
            if not longer or piece is None:
                raw = word[start].encode()
                piece = tuple([self.bytes[b] for b in raw]), self.unseen * len(raw)
            score = base + piece[1]
            if score > scores[end]:
                seconds[end] = scores[end]
                scores[end] = score
                back[end] = start, piece[0]
            elif score > seconds[end]:
                seconds[end] = score
            while longer and end < n:
                end += 1
                piece = get(word[start:end], self)
                if piece is None:
                    continue
                if piece is self:
                    break
                score = base + piece[1]
                if score > scores[end]:
                    seconds[end] = scores[end]
                    scores[end] = score
                    back[end] = start, piece[0]
                elif score > seconds[end]:
                    seconds[end] = score
        ids: tuple[int, ...] = ()
        loss, at = math.inf, n
        while at:
            if scores[at] - seconds[at] < loss:
                loss = scores[at] - seconds[at]
            at, own = back[at]
            ids = own + ids
        return scores[n], ids, loss

    def best_ways(self, words: Sequence[str]) -> Iterator[tuple[float, bytes, float]]:
        """``best_way`` of many short words at once, with packed ids."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        place = np.arange(len(letters)) - np.repeat(ends - lengths, lengths)
        left = np.repeat(lengths, lengths) - place
        # All pieces in the words: where they start, their length, id and score.
        at, node, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
        for size in range(1, SHORT + 1):
            step = node << 21 | letters[at + size - 1]
            to = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[to] == step
            node = np.where(known, self.leads[to], 0)
            ids, scores = self.node_ids[node], self.node_scores[node]
            if size == 1:  # a letter that is no piece is written as bytes
                raw = ids < 0
                n_bytes = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
                scores = np.where(raw, self.unseen * n_bytes, scores)
                known_pieces = np.ones(len(at), bool)
            else:
                known_pieces = ids >= 0
            found.append((at[known_pieces], np.full(np.count_nonzero(known_pieces), size), ids[known_pieces], scores[known_pieces]))
            going = known & (left[at] > size)
            at, node = at[going], node[going]
            if not len(at):
                break
        start, size, ids, scores = (np.concatenate(own) for own in zip(*found))
        # Pieces by the place in the word where they end, then by word, the longest first.
        end = start + size
        order = np.argsort((place[end - 1] * (len(letters) + 1) + end) * (SHORT + 1) - size)
        start, end, ids, scores = start[order], end[order], ids[order].astype(np.int32), scores[order]
        parts = np.searchsorted(place[end - 1], np.arange(lengths.max() + 1))
        # Index k stands for the place behind letter k - 1; a word starts with a score of 0.
        best, lost, back = np.zeros(len(letters) + 1), np.zeros(len(letters) + 1), np.zeros(len(letters) + 1, np.int64)
        for low, high in zip(parts[:-1], parts[1:]):
            own = scores[low:high] + np.where(place[start[low:high]] > 0, best[start[low:high]], 0.0)
            first = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            top = np.maximum.reduceat(own, first)
            spread = np.repeat(np.arange(len(first)), np.diff(np.append(first, high - low)))
            is_top = np.flatnonzero(own == top[spread])
            chosen = is_top[np.flatnonzero(np.diff(spread[is_top], prepend=-1))]
            own[chosen] = -math.inf
            reached = end[low:high][first]
            best[reached], lost[reached], back[reached] = top, top - np.maximum.reduceat(own, first), low + chosen
        total, loss, used = best[ends], np.full(len(words), math.inf), []
        word, at = np.arange(len(words)), ends
        while len(word):
            loss[word] = np.minimum(loss[word], lost[at])
            used.append(back[at])
            at = start[back[at]]
            word, at = word[place[at] > 0], at[place[at] > 0]
        used = np.concatenate(used)
        used = used[np.argsort(end[used])]
        row, raw = ids[used], np.flatnonzero(ids[used] < 0)
        counts = np.ones(len(used), np.int64)
        counts[raw] = n_bytes[start[used[raw]]]
        places = np.append(0, np.cumsum(counts))
        out = np.repeat(row, counts)
        for k in raw.tolist():
            out[places[k] : places[k + 1]] = [self.bytes[b] for b in chr(letters[start[used[k]]]).encode()]
        cuts = places[np.searchsorted(end[used], ends, "right")] * 4
        packed = out.tobytes()
        return zip(total.tolist(), (packed[a:b] for a, b in itertools.pairwise([0, *cuts.tolist()])), loss.tolist())

    def words(self, text: str) -> list[str | None]:
        """The words of a text, with the sign for spaces; None stands for such a sign in the text itself."""
        if SPACE not in text:
            return self.cut.findall(text.replace(" ", SPACE))
        parts: list[str | None] = []
        for k, plain in enumerate(text.split(SPACE)):
            parts += ([None] if k else []) + self.cut.findall(plain.replace(" ", SPACE))
        return parts

    def remember(self, texts: Iterable[list[str | None]]) -> None:
        """Segment the words of some texts that were not met yet, all at once."""
        if len(self.held) >= HELD_WORDS:
            self.held.older = {}
            self.held = _Held(self, self.held)
        held, older = self.held, self.held.older
        new = [word for word in set(itertools.chain.from_iterable(texts)) if word not in held and word not in older and len(word) <= SHORT]
        for some in itertools.batched(new, TOGETHER):
            for word, (score, ids, loss) in zip(some, self.best_ways(some)):
                held[word] = score, ids, loss, self.spells(array("i", ids), word)

    def encode(self, text: str) -> list[tuple[float, list[int]]]:
        """The best segmentations of a text, best first, as (score, ids)."""
        return [(score, array("i", ids).tolist()) for score, ids in self.encode_and_check(text, self.words(text))[0]]

    def encode_and_check(self, text: str, parts: list[str | None]) -> tuple[list[tuple[float, bytes]], bool]:
        """The best segmentations of a text, as (score, packed ids), and whether each of them decodes to it.

        ``parts`` are the text's words.

        A word's segmentations don't depend on its neighbours, so those of the text combine
        them, and only the words that lose least by a change can differ among the best. The
        lattices of these words are searched. For the same reason a text decodes exactly if
        its words do and they make up the whole text.
        """
        scores, first, losses, exact = zip(*map(self.held.__getitem__, parts)) if parts else ((), (), (), ())
        total = math.fsum(scores)
        plans: list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0.0, ())]
        if self.best > 1:
            for at in heapq.nsmallest(self.best - 1, range(len(losses)), key=losses.__getitem__):
                if losses[at] < math.inf:
                    ways = self.segment(parts[at])
                    plans = heapq.nsmallest(self.best, [(loss + ways[0][0] - score, (*changes, (at, ids))) for loss, changes in plans for score, ids in ways])
        out, alike = [], all(exact) and "".join([part or SPACE for part in parts]) == text.replace(" ", SPACE)
        for loss, changes in plans:
            pieces = list(first)
            for at, ids in changes:
                alike = alike and self.spells(ids, parts[at])
                pieces[at] = _packed(ids)
            out.append((total - loss, b"".join(pieces)))
        return out, alike

    def spells(self, ids: Iterable[int], word: str) -> bool:
        """Whether the pieces decode to a word, in which spaces are written as their sign."""
        return self.plain_bytes(ids) == word.replace(SPACE, " ").encode()

    def plain_bytes(self, ids: Iterable[int]) -> bytes:
        """The bytes that the pieces stand for."""
        return b"".join(map(self.plain.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, from any of its segmentations."""
        return self.plain_bytes(ids).decode()


@functools.lru_cache(maxsize=1)
def _pieces(model: bytes, best: int) -> Pieces:
    """One for all tasks that a worker runs, with the words that it has met."""
    return Pieces(model, best)


def _offsets(lists: list, size: int = 1) -> pa.Array:
    """Where each list starts, and the last one ends, in units of ``size``."""
    return pa.array(itertools.accumulate((len(own) // size for own in lists), initial=0), pa.int32())


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    """The packed ids of each text as a list."""
    return pa.ListArray.from_arrays(_offsets(packed, 4), pa.Array.from_buffers(pa.int32(), sum(map(len, packed)) // 4, [None, pa.py_buffer(b"".join(packed))]))


def _encoded(model: bytes, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model, best)
        for batch in batches:
            for part in slices(batch):
                ids, others, scores, exact = [], [], [], []
                texts = [text or "" for text in part.column("text").to_pylist()]
                words = [pieces.words(text) for text in texts]
                pieces.remember(words)
                for text, own in zip(texts, words):
                    ways, same = pieces.encode_and_check(text, own)
                    ids.append(ways[0][1])
                    others.append([own for _, own in ways[1:]])
                    scores.append([score for score, _ in ways])
                    exact.append(same)
                further = _id_lists([own for ways in others for own in ways])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        _id_lists(ids),
                        pa.ListArray.from_arrays(_offsets(others), further),
                        pa.array(scores, pa.list_(pa.float64())),
                        pa.array(exact),
                    ],
                    ["doc_id", "pieces", "others", "scores", "exact"],
                )

    return run


def encode_texts(docs: DataFrame, model: bytes, best: int = 2) -> DataFrame:
    """One row per text: doc_id, pieces, others, scores and exact.

    ``pieces`` are the ids of the best segmentation, ``others`` those of the next best ones, and
    ``scores`` the log-probabilities of all, best first. There are ``best`` of them, or fewer if
    the text has fewer. ``exact`` says that each of them decodes to the text. ``model`` holds the bytes of a SentencePiece model with byte pieces.

    Null and empty texts have no pieces and one score of 0. Rows with a null or repeated doc_id
    are encoded like all others. Further columns of ``docs`` are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _encoded(model, best), "doc_id long, pieces array<int>, others array<array<int>>, scores array<double>, exact boolean"
    )
