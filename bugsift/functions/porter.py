"""Porter stemming as native Spark expressions.

Implements the suffix-stripping steps of M. F. Porter, "An algorithm for suffix
stripping" (1980): 1a, 1b with its follow-up rules, 1c, 2, 3, 4, 5a and 5b, as
published. Tokens of at most two characters are left unchanged.

Each token travels through the steps as a ``struct<w, cv>``: the word and its
consonant/vowel pattern, one 'c' or 'v' per character. A 'y' is a vowel when it
follows a consonant and a consonant otherwise; every character other than
a, e, i, o, u and such a 'y' is a consonant. The pattern of a prefix is the
prefix of the pattern, and no replacement suffix contains a 'y', so the pattern
is computed once per token and then edited together with the word. The measure
``m`` of a stem is the number of "vc" pairs in its pattern.

Every step is one ``transform`` over the token array, so stemming runs inside
the row that holds the tokens: it needs no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VOWELS = ("a", "e", "i", "o", "u")

# Step rules as (suffix, replacement), from the paper's tables. Within a step
# the longest matching suffix decides; if its condition fails, the step leaves
# the word alone.
STEP_1A = (("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", ""))
STEP_2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
STEP_3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
STEP_4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _static_cv(text: str) -> str:
    """Pattern of a replacement suffix; none contains 'y', so context is moot."""
    return "".join("v" if ch in _VOWELS else "c" for ch in text)


def consonant_pattern(word: Column) -> Column:
    """The word's consonant/vowel pattern as a string of 'c' and 'v'.

    Three regex passes settle every 'y' that follows a non-'y' character (or
    starts the word); only words with a run of two or more 'y's, which are
    rare, take the character-by-character rule.
    """
    marked = F.translate(F.regexp_replace(word, "[^aeiouy]", "c"), "aeiou", "vvvvv")
    marked = F.regexp_replace(marked, "^y", "c")
    marked = F.regexp_replace(marked, "(?<=c)y", "v")
    marked = F.regexp_replace(marked, "(?<=v)y", "c")
    return F.when(word.contains("yy"), sequential_consonant_pattern(word)).otherwise(marked)


def sequential_consonant_pattern(word: Column) -> Column:
    """The pattern built one character at a time; exact for any 'y' run."""
    def extend(acc: Column, i: Column) -> Column:
        ch = word.substr(i, F.lit(1))
        after_consonant = (F.length(acc) > 0) & (acc.substr(F.length(acc), F.lit(1)) == "c")
        kind = (F.when(ch.isin(*_VOWELS), F.lit("v"))
                .when((ch == "y") & after_consonant, F.lit("v"))
                .otherwise(F.lit("c")))
        return F.concat(acc, kind)

    return F.when(
        F.length(word) > 0,
        F.aggregate(F.sequence(F.lit(1), F.length(word)), F.lit(""), extend),
    ).otherwise(F.lit(""))


class _Word:
    """Condition helpers over one ``struct<w, cv>`` lambda variable."""

    def __init__(self, x: Column, plain: bool = True):
        self.x = x
        self.plain = plain
        self.w = x["w"]
        self.cv = x["cv"]
        self.n = F.length(self.w)

    def ends(self, suffix: str) -> Column:
        return self.w.endswith(suffix)

    def stem_cv(self, k: int) -> Column:
        return self.cv.substr(F.lit(1), self.n - k)

    def measure(self, k: int) -> Column:
        """m of the stem left after removing k characters."""
        p = self.stem_cv(k)
        return (F.length(p) - F.length(F.replace(p, F.lit("vc"), F.lit("")))) / 2

    def has_vowel(self, k: int) -> Column:
        """*v*: the stem contains a vowel."""
        return self.stem_cv(k).contains("v")

    def double_consonant(self, k: int) -> Column:
        """*d: the stem ends with a double consonant."""
        m = self.n - k
        return ((m >= 2)
                & (self.w.substr(m, F.lit(1)) == self.w.substr(m - 1, F.lit(1)))
                & (self.cv.substr(m, F.lit(1)) == "c"))

    def cvc(self, k: int) -> Column:
        """*o: the stem ends consonant-vowel-consonant, the last not w, x or y."""
        m = self.n - k
        return ((m >= 3)
                & (self.cv.substr(m - 2, F.lit(3)) == "cvc")
                & ~self.w.substr(m, F.lit(1)).isin("w", "x", "y"))

    def last_char(self) -> Column:
        return self.w.substr(self.n, F.lit(1))

    def replace(self, k: int, replacement: str) -> Column:
        """Drop the last k characters and append ``replacement``."""
        return F.struct(
            F.concat(self.w.substr(F.lit(1), self.n - k), F.lit(replacement)).alias("w"),
            F.concat(self.cv.substr(F.lit(1), self.n - k),
                     F.lit(_static_cv(replacement))).alias("cv"),
        )

    def unchanged(self) -> Column:
        """The word as it is; a plain ``struct<w, cv>`` is passed on without a copy."""
        if self.plain:
            return self.x
        return F.struct(self.w.alias("w"), self.cv.alias("cv"))


def _suffix_step(rules, condition):
    """A step of (suffix, replacement) rules sharing one condition on k."""
    ordered = sorted(rules, key=lambda r: -len(r[0]))

    def step(x: Column) -> Column:
        word = _Word(x)
        out = None
        for suffix, replacement in ordered:
            k = len(suffix)
            value = (word.replace(k, replacement) if condition is None else
                     F.when(condition(word, k), word.replace(k, replacement))
                     .otherwise(word.unchanged()))
            out = (F.when(word.ends(suffix), value) if out is None
                   else out.when(word.ends(suffix), value))
        return out.otherwise(word.unchanged())

    return step


def _step_1b(x: Column) -> Column:
    """eed/ed/ing, marking words whose follow-up rules must run."""
    word = _Word(x)

    def tagged(value: Column, follow_up: bool) -> Column:
        return F.struct(value["w"].alias("w"), value["cv"].alias("cv"),
                        F.lit(follow_up).alias("f"))

    return (F.when(word.ends("eed"),
                   F.when(word.measure(3) > 0, tagged(word.replace(3, "ee"), False))
                   .otherwise(tagged(word.unchanged(), False)))
            .when(word.ends("ed") & word.has_vowel(2), tagged(word.replace(2, ""), True))
            .when(word.ends("ing") & word.has_vowel(3), tagged(word.replace(3, ""), True))
            .otherwise(tagged(word.unchanged(), False)))


def _step_1b_follow_up(x: Column) -> Column:
    word = _Word(x, plain=False)
    return (F.when(~x["f"], word.unchanged())
            .when(word.ends("at") | word.ends("bl") | word.ends("iz"), word.replace(0, "e"))
            .when(word.double_consonant(0) & ~word.last_char().isin("l", "s", "z"),
                  word.replace(1, ""))
            .when((word.measure(0) == 1) & word.cvc(0), word.replace(0, "e"))
            .otherwise(word.unchanged()))


def _step_4(x: Column) -> Column:
    word = _Word(x)
    out = None
    for suffix in sorted(STEP_4, key=lambda s: -len(s)):
        k = len(suffix)
        cond = word.measure(k) > 1
        if suffix == "ion":
            stem_last = word.w.substr(word.n - k, F.lit(1))
            cond = cond & stem_last.isin("s", "t")
        value = F.when(cond, word.replace(k, "")).otherwise(word.unchanged())
        out = (F.when(word.ends(suffix), value) if out is None
               else out.when(word.ends(suffix), value))
    return out.otherwise(word.unchanged())


def _step_5a(x: Column) -> Column:
    word = _Word(x)
    remove = (word.measure(1) > 1) | ((word.measure(1) == 1) & ~word.cvc(1))
    return F.when(word.ends("e") & remove, word.replace(1, "")).otherwise(word.unchanged())


def _step_5b(x: Column) -> Column:
    word = _Word(x)
    cond = (word.measure(0) > 1) & word.double_consonant(0) & word.ends("l")
    return F.when(cond, word.replace(1, "")).otherwise(word.unchanged())


_STEPS = (
    _suffix_step(STEP_1A, None),
    _step_1b,
    _step_1b_follow_up,
    _suffix_step((("y", "i"),), lambda w, k: w.has_vowel(k)),
    _suffix_step(STEP_2, lambda w, k: w.measure(k) > 0),
    _suffix_step(STEP_3, lambda w, k: w.measure(k) > 0),
    _step_4,
    _step_5a,
    _step_5b,
)


# Built expressions by the name of their input column. Building one takes
# thousands of calls into the JVM, while the result is an ordinary, immutable
# expression tree that any plan may reuse.
_BUILT: dict[str, Column] = {}


def stem_array(tokens: Column | str) -> Column:
    """Replace every token of an array<string> by its Porter stem.

    Order and repeats are kept, and equal tokens always get equal stems. Given a
    column name, the expression is built once and used again.
    """
    if not isinstance(tokens, str):
        return _build_stem_array(tokens)
    if tokens not in _BUILT:
        _BUILT[tokens] = _build_stem_array(F.col(tokens))
    return _BUILT[tokens]


def _build_stem_array(tokens: Column) -> Column:
    words = F.transform(tokens, lambda t: F.struct(t.alias("w"), consonant_pattern(t).alias("cv")))
    for step in _STEPS:
        words = F.transform(words, step)
    return F.zip_with(tokens, words,
                      lambda t, x: F.when(F.length(t) <= 2, t).otherwise(x["w"]))


def stem(word: Column) -> Column:
    """Porter stem of a single string; null stays null."""
    return F.when(word.isNull(), F.lit(None).cast("string")).otherwise(
        F.element_at(stem_array(F.array(word)), 1))
