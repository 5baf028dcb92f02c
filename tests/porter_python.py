"""A direct, slow Python reading of Porter (1980), used only to check the
Spark expressions in bugsift.functions.porter on real and invented tokens."""

VOWELS = set("aeiou")


def _is_consonant(word, i):
    ch = word[i]
    if ch in VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem):
    pattern = "".join("c" if _is_consonant(stem, i) else "v" for i in range(len(stem)))
    return pattern.count("vc")


def _has_vowel(stem):
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(stem):
    return (len(stem) >= 2 and stem[-1] == stem[-2]
            and _is_consonant(stem, len(stem) - 1))


def _cvc(stem):
    n = len(stem)
    return (n >= 3 and _is_consonant(stem, n - 1) and not _is_consonant(stem, n - 2)
            and _is_consonant(stem, n - 3) and stem[-1] not in "wxy")


def _rules(word, rules, condition):
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if condition(stem) else word
    return word


def porter_stem(word):
    if len(word) <= 2:
        return word
    w = word
    # 1a
    w = _rules(w, [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")], lambda s: True)
    # 1b
    follow = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, follow = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, follow = w[:-3], True
    if follow:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # 2
    w = _rules(w, [
        ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
        ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
        ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
        ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
        ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ], lambda s: _measure(s) > 0)
    # 3
    w = _rules(w, [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
                   ("ical", "ic"), ("ful", ""), ("ness", "")], lambda s: _measure(s) > 0)
    # 4
    for suffix in sorted(["al", "ance", "ence", "er", "ic", "able", "ible", "ant",
                          "ement", "ment", "ent", "ion", "ou", "ism", "ate", "iti",
                          "ous", "ive", "ize"], key=lambda s: -len(s)):
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            ok = _measure(stem) > 1
            if suffix == "ion":
                ok = ok and stem[-1:] in ("s", "t")
            if ok:
                w = stem
            break
    # 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w
