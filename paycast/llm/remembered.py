"""Encoded words that a worker process remembers, laid out for numpy."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa


def gather(values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[begin:begin + size]`` end to end, and the places where they end, from 0 on."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)], ends


class RememberedIds:
    """The ids of each word met so far; forgets all once there are more than ``limit`` words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        """Start anew, also at the end of a task: an idle worker process must not hold on to memory that others need."""
        self.number: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def of_segments(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[cuts[i]:cuts[i + 1]]`` end to end, and where each word's ids end, from 0 on."""
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        bounds = np.frombuffer(words.dictionary.buffers()[1], np.int64)[:len(words.dictionary) + 1].tolist()
        content = (words.dictionary.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        distinct = [content[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        if len(self.number) > self.limit:
            self.forget()
        number = np.fromiter((self.number.get(w, -1) for w in distinct), np.int64, len(distinct))
        unknown = np.flatnonzero(number < 0).tolist()
        unknown.sort(key=distinct.__getitem__)
        number[unknown] = np.arange(len(self.number), len(self.number) + len(unknown))
        self.number.update((distinct[i], int(number[i])) for i in unknown)
        for ids in self.encode([distinct[i].decode() for i in unknown]):
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        ends = np.frombuffer(self.ends, np.int64)
        code = number[words.indices.to_numpy()]
        return gather(np.frombuffer(self.ids, np.int32) if self.ids else np.empty(0, np.int32), ends[code], ends[code + 1] - ends[code])
