"""Line-first cleaning of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that end a sentence, in the scripts of most languages.
SENTENCE_END = r"[.!?…。！？؟।]"

#: What pages say about themselves rather than about their subject.
BOILERPLATE = ("all rights reserved", "accept cookies", "use of cookies", "uses cookies", "enable javascript",
               "privacy policy", "terms of use", "terms of service", "lorem ipsum", "click here", "sign up",
               "log in", "read more", "share this", "powered by", "subscribe to")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def spaced_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """How many words stand in windows of ``size`` words that occur twice or more.

    Windows are compared by 64-bit hash: sorted, equal ones are neighbours.
    """
    def count(w: Column) -> Column:
        windows = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("hash"), i.alias("at"))))
        pairs = bind(windows, lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))))
        starts = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(
            starts, lambda i: F.array(*[i + k for k in range(size)])))))

    return bind(words, lambda w: F.when(F.size(w) > size, count(w)).otherwise(0))


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    * Punctuation: it holds the end of a sentence; symbols are at most a tenth
      of its characters; at most one word in five, and two in all, carry
      doubled exclamation or question marks.
    * Navigation: it has no more than two menu separators, or they are rarer
      than one in six words.
    * Boilerplate: no stock phrase of web pages, unless it is a long paragraph.

    A line without a word passes.
    """
    gaps = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    symbols = F.length(line) - F.length(F.translate(line, "#*$%&|<>", ""))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    menu = F.regexp_count(line, F.lit(r"[|»›•·]"))
    sentences = line.rlike(SENTENCE_END) & (symbols * 10 <= F.length(line)) & ~((shouts > 2) & (shouts * 5 > gaps))
    stock = (F.length(line) <= 200) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~line.rlike(r"\S") | (sentences & ~((menu > 2) & (menu * 6 > gaps)) & ~stock)


def line_cleaning(text: Column, *, min_words: int = 50, most_repeated: float = 0.5,
                  most_lost: float = 0.3) -> Column:
    """What line-first cleaning makes of a text, as a struct.

    Lines that fail ``good_line`` are removed; ``text`` has the others. A text
    is ``kept`` if it loses at most ``most_lost`` of its characters to the
    rules and does not fail the basic limits (``base_failed``): at least
    ``min_words`` words, and at most ``most_repeated`` of them in three-word
    windows that occur twice or more.

    The other fields describe the original text: ``n_words`` (between white
    space), ``word_chars`` (their code points), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words``. A null text has no words, so it fails; its
    cleaned text is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = spaced_words(text)
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    clean = F.array_join(F.filter(lines, good_line), "\n")
    n_words, n_repeat = F.size(words), repeated_window_words(words)
    failed = (n_words < min_words) | (n_repeat > most_repeated * n_words)
    return F.struct(
        clean.alias("text"), n_words.cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
        n_repeat.cast("long").alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (F.length(clean) >= (1 - most_lost) * F.length(text))).alias("kept"))
