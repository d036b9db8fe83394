"""Licence phrases and licence texts in documents."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, hash_words, slices, split_words

#: Phrases that name a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that projects put into their files, and short declarations.
TEMPLATES = {
    "apache-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd-conditions": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "cc-by-nc": "licensed under cc by nc",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "no-warranty": "the software is provided as is without warranty of any kind express or implied",
    "rights-reserved": "all rights reserved",
}

#: Words that have to stand as they are, as they tell a licence from a similar one.
DECISIVE = {"cc-by-nc": "by nc"}


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after another."""
    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[words[at + k] == word]
    return at


def word_frequencies(docs: DataFrame, text_col: str, words: list[str]) -> dict[int, int]:
    """How often each of a few words occurs in all documents, by hash."""
    wanted = np.unique(hash_words(words))

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in slices(batches, "text"):
            found = split_words(batch.column("text")).hashes
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            total += np.bincount(place[wanted[place] == found], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], names=["word", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {int(w): 0 for w in wanted} | {int(wanted[r["word"]]): r["n"] for r in rows}


def _in_spans(marks: np.ndarray, size: int) -> np.ndarray:
    """Per row: whether there is a mark among the ``size`` places from each place on."""
    total = np.cumsum(np.pad(marks, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
    return total[:, size:] > total[:, :-size]


class TemplateIndex:
    """Finds every block of text that holds enough of a template's words.

    A block for a template of ``n`` words is any ``2 n`` consecutive words, or
    a whole shorter text. It matches if it has at least ``share`` of the
    template's distinct words and, if ``decisive`` has words for the template,
    these one after another. The words of a template are ordered by their
    frequency in the corpus, rarest first. A matching block has one of the
    first few (prefix filter), so only the blocks around those are compared.
    """

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[int, int], share: float,
                 decisive: Mapping[str, str]):
        self.parts = []
        for name, text in templates.items():
            hashes = hash_words(text.split())
            ordered = np.array(sorted({int(h) for h in hashes}, key=lambda h: (frequency.get(h, 0), h)), np.uint64)
            needed = math.ceil(share * len(ordered) - 1e-9)
            self.parts.append((name, len(hashes), ordered, needed, hash_words(decisive.get(name, "").split())))
        self.prefix = np.unique(np.concatenate([o[:len(o) - need + 1] for _, _, o, need, _ in self.parts]))

    def search(self, found: Words) -> list[tuple[int, str, float]]:
        """Matches in a batch of texts: number of the text, name of the template, share of its words."""
        place = np.minimum(np.searchsorted(self.prefix, found.hashes), len(self.prefix) - 1)
        seen = np.flatnonzero(self.prefix[place] == found.hashes)
        out = []
        for name, length, ordered, needed, phrase in self.parts:
            own = seen[np.isin(found.hashes[seen], ordered[:len(ordered) - needed + 1])]
            phrases = _places(found.hashes, phrase) if len(phrase) and len(own) else None
            for low in range(0, len(own), 4096):
                at = own[low:low + 4096]
                text = np.searchsorted(found.first, at, side="right") - 1
                around = at[:, None] + np.arange(1 - 2 * length, 2 * length)
                inside = (around >= found.first[text][:, None]) & (around < found.first[text + 1][:, None])
                words = found.hashes[np.clip(around, 0, len(found.hashes) - 1)]
                held = np.zeros((len(at), 2 * length), np.int32)
                for word in ordered:
                    held += _in_spans((words == word) & inside, 2 * length)
                if phrases is not None:
                    ends = around + len(phrase) <= found.first[text + 1][:, None]
                    whole = _in_spans(np.isin(around, phrases) & inside & ends, 2 * length - len(phrase) + 1)
                    held *= whole[:, :2 * length]
                most = held.max(axis=1)
                out += [(int(t), name, int(m) / len(ordered)) for t, m in zip(text, most) if m >= needed]
        return out


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  share: float = 0.8, decisive: Mapping[str, str] = DECISIVE) -> DataFrame:
    """Licence phrases and texts of each document.

    Columns: ``id``; ``n_words``; ``n_base``, the places where a phrase's words
    stand one after another; ``first_word`` and ``last_word``, the first and
    last such place (words count from 0; null without one); ``base_labels``,
    what the phrases stand for; ``labels``, these and the names of templates of
    which a block holds at least ``share`` of the words and all ``decisive``
    ones (see ``TemplateIndex``); ``score``, 1 with a phrase, else the largest such
    share, else 0. Labels are distinct, sorted and joined by commas.

    A null text counts as empty: no words, no labels. One row per input row,
    repeated rows included; further columns of ``docs`` are ignored.
    """
    frequency = word_frequencies(docs, text_col, " ".join(templates.values()).split())
    index = TemplateIndex(templates, frequency, share, decisive)
    wanted = [(hash_words(phrase.split()), label) for phrase, label in phrases.items()]
    columns = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
               "base_labels": "string", "labels": "string", "score": "double"}

    def scan_part(texts: pa.Array) -> dict[str, list]:
        found = split_words(texts)
        n = len(texts)
        base, more, score = [set() for _ in range(n)], [set() for _ in range(n)], [0.0] * n
        places: list[list[int]] = [[] for _ in range(n)]
        for phrase, label in wanted:
            at = _places(found.hashes, phrase)
            text = np.searchsorted(found.first, at, side="right") - 1
            whole = at + len(phrase) <= found.first[text + 1]
            for t, a in zip(text[whole].tolist(), at[whole].tolist()):
                places[t].append(a - int(found.first[t]))
                base[t].add(label)
                score[t] = 1.0
        for t, name, held in index.search(found):
            more[t].add(name)
            score[t] = max(score[t], held)
        return {"n_words": found.counts.tolist(), "n_base": [len(p) for p in places],
                "first_word": [min(p, default=None) for p in places],
                "last_word": [max(p, default=None) for p in places],
                "base_labels": [",".join(sorted(b)) for b in base],
                "labels": [",".join(sorted(b | m)) for b, m in zip(base, more)], "score": score}

    @F.arrow_udf(", ".join(f"{c} {t}" for c, t in columns.items()))
    def scan(texts: pa.Array) -> pa.Array:
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        out: dict[str, list] = {c: [] for c in columns}
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            for c, values in scan_part(part.column("text")).items():
                out[c] += values
        return pa.StructArray.from_arrays([pa.array(out[c], kinds[t]) for c, t in columns.items()], names=list(columns))

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("found")).select(id_col, "found.*")
