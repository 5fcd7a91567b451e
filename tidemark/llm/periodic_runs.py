"""Passages of a text that repeat themselves over and over.

A run is a stretch of consecutive words with a period: each word equals the one a period
before it, and no neighbouring word carries on.  Runs are found with a suffix automaton.
When a word is appended, the states on the path from the new prefix to the root get the
new position as their last occurrence, and a link-cut access recolours that path one
segment at a time.  A segment tells how far the same words lie back and how many of them
agree: if that is more than their distance, they form a square, and the longest square of
each start and period is the run.

Most text has no runs.  Inside one, any three words in a row come again within a period,
so only stretches where that holds for long enough are given to the automaton.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_segments

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts that a task answers for at a time.
ROWS = 256


def suffix_automaton(words: list) -> tuple[array, array, array]:
    """Per state its link and longest length, and per prefix its state.  State 0 is the root.

    Nearly every state has one way on; it stands in two arrays, further ways in a dictionary."""
    code, next_code = {}, 0
    link, length = array("i", [-1]), array("i", [0])
    first_word, first_state, more = array("i", [-1]), array("i", [0]), {}
    prefixes, last = array("i"), 0
    for i, word in enumerate(words):
        w = code.get(word)
        if w is None:
            w = code[word] = next_code
            next_code += 1
        new = len(link)
        link.append(0)
        length.append(i + 1)
        first_word.append(-1)
        first_state.append(0)
        prefixes.append(new)
        p, last = last, new
        while p >= 0:
            if first_word[p] == w:
                q = first_state[p]
                break
            if first_word[p] < 0:
                first_word[p], first_state[p] = w, new
            else:
                ways = more.setdefault(p, {})
                if w in ways:
                    q = ways[w]
                    break
                ways[w] = new
            p = link[p]
        else:
            continue
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        clone = len(link)
        link.append(link[q])
        length.append(length[p] + 1)
        first_word.append(first_word[q])
        first_state.append(first_state[q])
        if q in more:
            more[clone] = dict(more[q])
        link[q] = link[new] = clone
        while p >= 0:
            if first_word[p] == w:
                if first_state[p] != q:
                    break
                first_state[p] = clone
            elif p in more and more[p].get(w) == q:
                more[p][w] = clone
            else:
                break
            p = link[p]
    return link, length, prefixes


class LastOccurrences:
    """The automaton's states by their last occurrence: each path of the link tree whose
    states last occurred together is a splay tree by depth, with its position at the root."""

    def __init__(self, link: array):
        n = len(link)
        self.up = array("i", link)
        self.up[0] = 0
        self.less, self.deeper, self.seen = array("i", bytes(4 * n)), array("i", bytes(4 * n)), array("i", bytes(4 * n))

    def splay(self, x: int) -> None:
        up, less, deeper, seen = self.up, self.less, self.deeper, self.seen
        while True:
            y = up[x]
            if not y or (less[y] != x and deeper[y] != x):
                return
            z = up[y]
            inner = z and (less[z] == y or deeper[z] == y)
            turns = (x,)
            if inner:
                turns = (y, x) if (less[z] == y) == (less[y] == x) else (x, x)
            for v in turns:
                p = up[v]
                g = up[p]
                if g and less[g] == p:
                    less[g] = v
                elif g and deeper[g] == p:
                    deeper[g] = v
                else:
                    seen[v] = seen[p]
                up[v] = g
                if less[p] == v:
                    child = less[p] = deeper[v]
                    deeper[v] = p
                else:
                    child = deeper[p] = less[v]
                    less[v] = p
                if child:
                    up[child] = p
                up[p] = v

    def access(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``state`` to the root with ``position`` (from 1); yields the
        deepest state of each segment with its last occurrence before."""
        up, deeper, seen = self.up, self.deeper, self.seen
        x, below = state, 0
        while x:
            self.splay(x)
            cut = deeper[x]
            if cut:
                seen[cut] = seen[x]
            deeper[x] = below
            if seen[x]:
                yield x, seen[x]
            below, x = x, up[x]
        self.splay(state)
        seen[state] = position


def runs_of(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs of a word list, by start and period."""
    link, length, prefixes = suffix_automaton(words)
    tree, found = LastOccurrences(link), {}
    for i, state in enumerate(prefixes):
        for deepest, before in tree.access(state, i + 1):
            period, same = i + 1 - before, length[deepest]
            # ``same`` words end at both places, so the period holds over both together.
            if same + period >= max(least_words, least_periods * period):
                found[i + 1 - same - period, period] = same + period
    return [(start, n, period) for (start, period), n in sorted(found.items())]


def candidate_stretches(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Separate stretches (start, end) that hold every run; ``words`` are hashes of consecutive words.

    In a run of period q, three words in a row come again within q, at all places but the
    first q and last two.  Periods are taken by size, up to each power of two."""
    n = len(words) - 2
    if n < 1:
        return []
    threes = words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1] * np.uint64(0xD6E8FEB86659FD93) + words[2:] * np.uint64(0xBF58476D1CE4E5B9)
    order = threes.argsort(kind="stable")
    back = np.full(n, n + 2)
    again = np.flatnonzero(threes[order[1:]] == threes[order[:-1]])
    back[order[again + 1]] = order[again + 1] - order[again]
    marks, most = np.zeros(n + 3, np.int64), 1
    while len(again) and most < 2 * (n + 2):
        near = np.diff(np.r_[False, back <= most, False].astype(np.int8))
        starts, ends = np.flatnonzero(near == 1), np.flatnonzero(near == -1)
        period = most // 2 + 1  # the smallest of this size
        long = ends - starts >= max(least_words, least_periods * period) - period - 2
        np.add.at(marks, np.maximum(starts[long] - most, 0), 1)
        np.add.at(marks, ends[long] + 2, -1)
        most *= 2
    inside = np.diff(np.r_[False, np.cumsum(marks)[:-1] > 0, False].astype(np.int8))
    return list(zip(np.flatnonzero(inside == 1).tolist(), np.flatnonzero(inside == -1).tolist()))


def text_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """The runs of a whole text."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return [(start + a, n, period) for a, b in candidate_stretches(hashes, least_words, least_periods)
            for start, n, period in runs_of(words[a:b], least_words, least_periods)]


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run repeats: each run keeps its first period, unless
    another run drops it."""
    if not runs:
        return words
    start, n, period = np.array(runs).T
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, start + period, 1)
    np.add.at(marks, start + n, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(marks)[:-1] == 0)]


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """``doc_id, runs, collapsed_text``, one row per row of ``docs``.

    Words lie between ASCII white space and compare exactly.  ``runs`` lists ``start`` (word
    number from 0), ``length`` and ``period`` of every run of ``least_words`` (4 or more) words and
    ``least_periods`` (3 or more) periods at least, by start and period.  ``collapsed_text`` has
    the words that no run repeats, joined by one space.  NULL, empty and blank texts have no
    runs and an empty collapsed text; every row is treated by itself, repeated ids too.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                ids, texts = batch.slice(at, ROWS).columns
                runs, shorter = [], []
                for text in texts:
                    words = [w for part in text_segments(text.as_py()) for w in part.split()]
                    found = text_runs(words, least_words, least_periods)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    shorter.append(b" ".join(collapsed(words, found)))
                columns = [ids, pa.array(runs, pa.list_(run)), pa.array(shorter, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed_text"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary"))
    return rows.mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
