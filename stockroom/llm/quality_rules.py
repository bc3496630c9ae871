"""Line-first quality rules: clean a document line by line, then judge it by what is left."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import SPACES, bind, read

# Legal and technical notices, in English, German, French, Spanish and Italian; a short line that has one is no prose.
NOTICES = (
    "all rights reserved", "privacy policy", "cookie policy", "terms of use", "terms of service", "enable javascript", "lorem ipsum",
    "alle rechte vorbehalten", "datenschutzerklärung", "cookie-richtlinie", "nutzungsbedingungen",
    "tous droits réservés", "politique de confidentialité", "mentions légales",
    "todos los derechos reservados", "política de privacidad", "política de cookies",
    "tutti i diritti riservati", "informativa sulla privacy",
)
# Words of buttons and of share and cookie bars in the same languages; prose uses them too, so only lines of a few words fail by them.
BUTTONS = (
    "click here", "read more", "sign in", "sign up", "log in", "subscribe to our newsletter", "accept all cookies", "share on", "back to top",
    "hier klicken", "weiterlesen", "anmelden", "alle cookies akzeptieren", "teilen auf", "nach oben",
    "cliquez ici", "lire la suite", "se connecter", "accepter les cookies", "partager sur", "haut de page",
    "haga clic aquí", "leer más", "iniciar sesión", "aceptar las cookies", "compartir en", "volver arriba",
    "clicca qui", "leggi tutto", "accedi", "accetta i cookie", "condividi su", "torna su",
)
SYMBOLS = "#*$%&|<>"
SEPARATORS = (" | ", " > ", " » ", " · ")
WINDOW = 8


def _count(text: Column, part: str) -> Column:
    """Occurrences of ``part``: the bytes that its removal takes away, over its own."""
    removed = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))
    return F.floor(removed / len(part.encode("utf-8")))


def _count_any(text: Column, parts: Iterable[str]) -> Column:
    return reduce(Column.__add__, [_count(text, part) for part in parts])


def _words(text: Column) -> Column:
    spaced = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), SPACES[1:], text)
    return F.array_remove(F.split(spaced, " ", -1), "")


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of word runs twice as long: each of ``step`` words with the one that starts ``step`` words later."""
    return bind(
        hashes,
        lambda h: F.zip_with(
            F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))),
            F.slice(h, step + 1, F.size(h)),
            lambda left, right: F.xxhash64(left, right),
        ),
    )


def _repeated_starts(hashes: Column) -> Column:
    """Ascending positions of the hashes that occur at least twice."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        # As long as ``s``, which is empty for texts of five to seven words: they have runs of four words but none of eight.
        before = F.slice(F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), s), 1, F.size(s))
        neighbours = F.arrays_zip(s.alias("here"), before.alias("before"), F.slice(s, 2, F.size(s)).alias("after"))
        twice = F.filter(
            neighbours,
            lambda n: n["here"]["h"].eqNullSafe(n["before"]["h"]) | n["here"]["h"].eqNullSafe(n["after"]["h"]),
        )
        return F.array_sort(F.transform(twice, lambda n: n["here"]["i"]))

    return bind(placed, positions)


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at the given ascending positions."""
    state = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct(
            (i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).cast("int").alias("n")
        ),
    )
    return state["n"]


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _one_of(phrases: Iterable[str]) -> str:
    """A pattern for any of the phrases as whole words."""
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(phrases)})(?![\p{{L}}\p{{N}}])"


def _boilerplate(line: Column, notice_chars: int, button_words: int) -> Column:
    few_words = _count(line, " ") < button_words
    short = F.length(line) <= notice_chars
    return short & F.lower(line).rlike(_one_of(NOTICES)) | few_words & F.lower(line).rlike(_one_of(BUTTONS))


def _leads_on(line: Column) -> Column:
    """Ends like a teaser or a button that leads to another page: in a bracketed ellipsis or an arrow."""
    return line.rlike(r"(?:[\[(](?:\.{3}|…)[\])]|[»›→]|>>)\s*$")


def keep_line(line: Column, notice_chars: int = 200, button_words: int = 8) -> Column:
    """Whether a line passes the rules on punctuation, navigation and boilerplate; a blank line does.

    * Punctuation: a line fails when it has four or more ``#*$%&|<>`` characters and more of these than words, when three or
      more of its words, and more than every fifth, end in doubled ``!``, or when it ends in ``[...]`` or an arrow, as teasers and
      buttons do. So headings, bullets, prices and titles stay.
    * Navigation: a line fails when it is a list of short items, four or more and under six words each, set apart by
      ``|``, ``>``, ``»`` or ``·``. Table rows, which begin and end with ``|``, stay.
    * Boilerplate: a line of at most ``notice_chars`` characters fails when it has one of the ``NOTICES``, and one of at most
      ``button_words`` words when it has one of the ``BUTTONS``, both as whole words.
    """
    n_words = _count(line, " ") + 1
    symbols, shouts, items = _count_any(line, SYMBOLS), _count(line, "!!"), _count_any(line, SEPARATORS)
    decorated = (symbols >= 4) & (symbols > n_words) | (shouts >= 3) & (shouts * 5 > n_words)
    links = (items >= 3) & (items * 6 > n_words) & ~line.rlike(r"^\s*\|.*\|\s*$")
    return ~(decorated | links | _leads_on(line) | _boilerplate(line, notice_chars, button_words))


def apply_quality_rules(
    docs: DataFrame, max_loss: float = 0.5, text: str = "text", notice_chars: int = 200, button_words: int = 8
) -> DataFrame:
    """Clean every text by line and tell which documents to keep.

    Lines that fail ``keep_line`` are removed. A document is rejected when it has under 20 words, when
    over 30 % of its words lie in 8-word passages that it repeats, or when the removed lines held more
    than ``max_loss`` of its characters.

    Returns ``docs`` with these columns added (or replaced): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``, the lines that passed. A null
    or empty text has no words, so it is rejected, and its clean text is empty. Each row is judged alone:
    repeated rows get equal verdicts. The work is one pass without a shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n", -1)
    filled = F.filter(lines, _has_word)
    measured = docs.withColumns(
        {
            "__words": _words(body),
            "n_symbols": _count_any(body, SYMBOLS).cast("long"),
            "n_dup_lines": bind(filled, lambda f: F.size(f) - F.size(F.array_distinct(f))).cast("long"),
        }
    )
    # Most texts hold no mark that the other rules count, so only these two have to look at their lines.
    marked = (F.col("n_symbols") > 0) | reduce(Column.__or__, [body.contains(m) for m in ("!!", *SEPARATORS[2:])])
    plain = F.filter(lines, lambda line: ~(_leads_on(line) | _boilerplate(line, notice_chars, button_words)))
    kept_lines = F.when(marked, F.filter(lines, lambda line: keep_line(line, notice_chars, button_words))).otherwise(plain)
    four_words = _joined(_joined(F.transform("__words", lambda word: F.xxhash64(word)), 1), 2)
    hashed = measured.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "clean_text": F.array_join(kept_lines, "\n"),
            "__fours": four_words,
        }
    ).drop("__words")
    # A text whose runs of four words all differ repeats no run of eight.
    all_differ = F.size(F.array_distinct("__fours")) == F.size("__fours")
    repeats = F.when(all_differ, 0).otherwise(_covered(_repeated_starts(_joined(F.col("__fours"), 4))))
    counted = hashed.withColumn("n_repeat_words", repeats.cast("long")).drop("__fours")
    judged = counted.withColumn(
        "base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    )
    lost = F.length(body) - F.length("clean_text")
    return judged.withColumn("kept", ~F.col("base_failed") & (lost <= F.length(body) * max_loss))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
