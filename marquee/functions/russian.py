"""The Snowball Russian stemmer ("Snowball: A language for stemming algorithms", 2001).

Vowels are а е и о у ы э ю я; ё is not folded to е and counts as a non-vowel. All endings
are searched inside RV (the part after the first vowel); among the endings of one class the
longest match inside RV is the only one considered. Tokens without Cyrillic letters come out
unchanged because they contain no Russian vowel.
"""

from __future__ import annotations

_VOWELS = frozenset("аеиоуыэюя")

# Ending classes of the algorithm. Group 1 endings must follow а or я (which stays).
PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
    "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
VERB_2 = (
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым",
    "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю",
)
NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой",
    "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь",
    "ию", "ью", "ю", "ия", "ья", "я",
)
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(word: str) -> tuple[int, int]:
    """(rv, r2): start indexes of RV and R2 (len(word) when empty)."""
    n = len(word)
    i = 0
    while i < n and word[i] not in _VOWELS:
        i += 1
    rv = i + 1 if i < n else n
    # R1: after the first non-vowel following a vowel; R2: the same inside R1.
    def after_vowel_consonant(start: int) -> int:
        j = start
        while j < n and word[j] not in _VOWELS:
            j += 1
        while j < n and word[j] in _VOWELS:
            j += 1
        return j + 1 if j < n else n
    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1) if r1 < n else n
    return rv, r2


def _strip(word: str, rv: int, group1: tuple, group2: tuple) -> str | None:
    """Remove the longest ending of the class found inside RV; None when none applies."""
    best, best_group = "", 0
    for group_no, endings in ((1, group1), (2, group2)):
        for ending in endings:
            if len(ending) > len(best) and word.endswith(ending) and len(word) - len(ending) >= rv:
                best, best_group = ending, group_no
    if not best:
        return None
    cut = len(word) - len(best)
    if best_group == 1 and not (cut - 1 >= rv and word[cut - 1] in "ая"):
        return None
    return word[:cut]


def _adjectival(word: str, rv: int) -> str | None:
    stripped = _strip(word, rv, (), ADJECTIVE)
    if stripped is None:
        return None
    participle = _strip(stripped, rv, PARTICIPLE_1, PARTICIPLE_2)
    return participle if participle is not None else stripped


def russian_stem(token: str) -> str:
    """The Snowball Russian stem of a lower-case token."""
    if not any("Ѐ" <= ch <= "ӿ" for ch in token):
        return token
    rv, r2 = _regions(token)
    w = token
    # Step 1
    out = _strip(w, rv, PERFECTIVE_GERUND_1, PERFECTIVE_GERUND_2)
    if out is None:
        reflexive = _strip(w, rv, (), REFLEXIVE)
        if reflexive is not None:
            w = reflexive
        for step in (lambda x: _adjectival(x, rv),
                     lambda x: _strip(x, rv, VERB_1, VERB_2),
                     lambda x: _strip(x, rv, (), NOUN)):
            out = step(w)
            if out is not None:
                break
        if out is None:
            out = w
    w = out
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3: derivational endings inside R2
    for ending in sorted(DERIVATIONAL, key=len, reverse=True):
        if w.endswith(ending):
            if len(w) - len(ending) >= max(r2, rv):
                w = w[: -len(ending)]
            break
    # Step 4
    superlative = _strip(w, rv, (), SUPERLATIVE)
    if superlative is not None:
        w = superlative
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif w.endswith("нн") and len(w) - 2 >= rv:
        w = w[:-1]
    elif w.endswith("ь") and len(w) - 1 >= rv:
        w = w[:-1]
    return w
