"""Personal data replaced by surrogates of the same type, format, script and gender."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

from pyspark.sql import DataFrame

from transit_lakehouse.llm.common import with_text_columns
from transit_lakehouse.llm.names import FAMILY_NAMES, GIVEN_NAMES

_GIVEN = {name: (names.split(), k) for names in GIVEN_NAMES.values() for k, name in enumerate(names.split())}
TITLES = set("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split())
#: Letters and digits are replaced by others of their set, so that the form of a word stays.
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "аеиоуыэюя",
             "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
             "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
_PLACES = {c: (alphabet, k) for alphabet in ALPHABETS for k, c in enumerate(alphabet)}
SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key", "access_key")

_EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}(?![\w-])")
_SECRET = re.compile(rf"(?i)(?<![a-z])(?:{'|'.join(SECRET_WORDS)})[\"']?\s*[:=]\s*[\"']?([^\s\"',;]{{6,}})")
_DIGITS = re.compile(r"\d+")
_NUMBER = re.compile(
    r"(?<!\w)(?<!\d[.,-])(?:(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)|(?P<social>\d{3}-\d{2}-\d{4})(?![-\d])"
    r"|(?P<account>\d{13,19}|\d{4}([ -])\d{4}\4\d{4}\4\d{1,7})(?![\d])"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
    r"|\d{3}([.-])\d{3}\6\d{4}"
    r"|0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{3,4}|0[1-9]\d{1,3}[ /-]\d{6,8}|0[1-9](?:[ .]\d\d){4})(?![\d-]))(?!\w)")
_BANK = re.compile(r"[A-Z](?<!\w.)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
#: Country codes of phone numbers; all others have three digits.
_COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: Words after a name that make it the name of a place; those that are family names too, like Hall or Park, are left out.
PLACE_WORDS = set("""Airport Avenue Bay Boulevard Bridge Cathedral City College County Creek Falls Gardens Harbour Hospital
    Island Islands River Road School Square Station Street University Valley""".split())
_PLACE_BEFORE = ("Saint ", "San ", "Santa ", "St ", "St. ")
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
#: A capitalised word, also one like O'Brien or Jean-Paul, or an initial.
_WORD = rf"{_CAPITAL}(?<!\w.)(?:[^\W\d_]++|(?=['’]{_CAPITAL})|(?!\w))(?:['’-]{_CAPITAL}[^\W\d_]++)*+"
_BETWEEN = "(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ter|ten|zu|bin|al) )*+"
_NAME = re.compile(_WORD)
_NEXT_NAME = re.compile(rf" {_BETWEEN}({_WORD})")
_AFTER_SHORT = re.compile(rf"(?:\. ?| ){_BETWEEN}({_WORD})")


class Surrogates:
    """Keyed surrogates; equal values always get equal ones, different values different ones.

    A value is a number within its format (the alphabets of its characters, or a list of names).
    The numbers of a format are ordered by a keyed permutation and each value is replaced by its
    successor in that order. So no two values collide, whichever documents and tasks they are in,
    no value stays as it is, and no table of replacements has to be kept. The case of emails and
    the spacing of numbers don't count: all spellings of a value get spellings of one surrogate.
    """

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.replaced = lru_cache(100_000)(self._replaced)

    def _permuted(self, kind: str, x: int, size: int, back: bool = False) -> int:
        """``x``'s place in the keyed order of 0 to size - 1, or with ``back`` the number at place ``x``."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            for turn in reversed(range(6)) if back else range(6):
                text = f"{kind}|{size}|{turn}|{left if back else right}".encode()
                mixed = int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest()) & mask
                left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
            x = left << half | right
            if x < size:
                return x

    def successor(self, kind: str, x: int, size: int) -> int:
        return x if size < 2 else self._permuted(kind, (self._permuted(kind, x, size) + 1) % size, size, back=True)

    def spelled(self, kind: str, text: str) -> str:
        """Other characters of the same alphabets; those in no alphabet stay."""
        found = [_PLACES.get(c) for c in text]
        number, size = 0, 1
        for place in found:
            if place:
                number, size = number * len(place[0]) + place[1], size * len(place[0])
        form = "".join(place[0][0] if place else c for place, c in zip(found, text))
        number, out = self.successor(f"{kind}|{form}", number, size), []
        for place, c in zip(reversed(found), reversed(text)):
            if place:
                number, k = divmod(number, len(place[0]))
                c = place[0][k]
            out.append(c)
        return "".join(reversed(out))

    def _name(self, part: str) -> str:
        if part not in _GIVEN:
            return self.spelled("family", part)
        names, k = _GIVEN[part]
        return names[self.successor("given" + names[0], k, len(names))]

    def _replaced(self, kind: str, text: str) -> str:
        if kind in ("given", "family"):  # a listed name has one surrogate, whichever part of a name it is
            return "".join(self._name(part) for part in re.split("(['’-])", text))
        if kind == "email":
            name, _, domain = "".join(c.lower() if len(c.lower()) == 1 else c for c in text).rpartition("@")
            host, _, top = domain.rpartition(".")
            new = f"{self.spelled('name', name)}@{self.spelled('host', host)}.{top}"
            return "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for n, c in zip(new, text))
        if kind == "address":
            number = int.from_bytes(bytes(map(int, text.split("."))))
            return ".".join(map(str, self.successor(kind, number, 2**32).to_bytes(4)))
        if kind == "account":  # the last digit keeps its distance from the valid check digit
            digits = re.sub(r"\D", "", text)
            off = (int(digits[-1]) - _check_digit(digits[:-1])) % 10
            head = self.spelled(kind, digits[:-1])
            return _spaced(f"{head}{(_check_digit(head) + off) % 10}", text)
        if kind == "phone":  # a country code or leading zero stays; numbers without either count as those of +1
            digits = re.sub(r"\D", "", text)
            code = _COUNTRY.match(digits)[0] if text[0] == "+" else "0" * (text[0] == "0")
            return _spaced(code + self.spelled(f"{kind}{code or 1}", digits[len(code):]), text)
        if kind == "bank":
            plain = text.replace(" ", "")
            tail = self.spelled(kind, plain[4:])
            digits = "".join(str(int(c, 36)) for c in tail + text[:2] + "00")
            return _spaced(f"{text[:2]}{98 - int(digits) % 97:02d}{tail}", text)
        return self.spelled(kind, text)

    def replace(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The text with surrogates, and each one's kind, start and length in it."""
        out, spans, last, grown = [], [], 0, 0
        for start, end, kind in find_entities(text):
            new = self.replaced(kind, text[start:end])
            out += [text[last:start], new]
            spans.append((kind, start + grown, len(new)))
            grown += len(new) - (end - start)
            last = end
        return "".join([*out, text[last:]]), spans


def _spaced(value: str, like: str) -> str:
    """The letters and digits of ``value`` with the other characters of ``like`` between them."""
    rest = iter(value)
    return "".join(next(rest) if c.isalnum() else c for c in like)


def _check_digit(digits: str) -> int:
    total = 0
    for k, d in enumerate(int(c) for c in reversed(digits) if c.isdigit()):
        total += sum(divmod(2 * d, 10)) if k % 2 == 0 else d
    return -total % 10


def _is_given(word: str) -> bool:
    return word in _GIVEN or "-" in word and word.partition("-")[0] in _GIVEN


def _name_from(text: str, m: re.Match) -> tuple[list[tuple[str, str]], int]:
    """The parts, with their kinds, of the name that starts with a title, given name or initial, and its end."""
    word, end, titled, family, parts = m[0], m.end(), False, False, []
    while True:
        short = len(word) == 1 or word in TITLES
        if word in TITLES and not parts:
            titled = True
        elif len(word) > 1:
            if not family and _is_given(word):
                parts.append((word, "given"))
            elif word not in TITLES and (word in FAMILY_NAMES or not family and (titled or parts)):
                parts.append((word, "family"))
                family = True
            else:
                break
        end = m.end()
        m = (_AFTER_SHORT if short else _NEXT_NAME).match(text, end)
        if not m:
            break
        word = m[1]
        if word in PLACE_WORDS and not titled:
            return [], m.end()
    if not family and parts:  # the last of several given names is the family name
        parts = [*parts[:-1], (parts[-1][0], "family")] if titled or len(parts) > 1 else []
    return parts, end


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of personal data, in order and without overlaps.

    Emails, secrets after words such as ``token =``, network addresses, account and card numbers,
    social security, phone and bank account numbers, and names: known given names or a title
    with a capitalised word after them, or an initial with a known family name. Initials may stand
    between. Where such a name's parts return alone, they count too. Names of places, such as
    streets and stations called after persons, are left alone.
    """
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in SECRET_WORDS):
        found += [(*m.span(1), "secret") for m in _SECRET.finditer(text)]
    at = _DIGITS.search(text)
    if at:
        found += [(*m.span(), "bank") for m in _BANK.finditer(text)
                  if int("".join(str(int(c, 36)) for c in (m[0][4:] + m[0][:4]).replace(" ", ""))) % 97 == 1]
    while at:
        start = at.start()
        m = _NUMBER.match(text, start)
        while not m and start and text[start - 1] in "+(" and at.start() - start < 2:
            start -= 1
            m = _NUMBER.match(text, start)
        if m and (not m["address"] or all(int(x) < 256 for x in m[0].split("."))):
            found.append((*m.span(), next(k for k, v in m.groupdict().items() if v)))
        at = _DIGITS.search(text, m.end() if m else at.end())
    names: dict[str, str] = {}
    done = 0
    for m in _NAME.finditer(text):
        word = m[0]
        if m.start() >= done and not text.endswith(_PLACE_BEFORE, 0, m.start()) and (word in TITLES or _is_given(word) or len(word) == 1 and text.startswith(".", m.end())):
            parts, done = _name_from(text, m)
            for part, kind in parts:
                names.setdefault(part, kind)
    if names:
        alone = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
        found += [(*m.span(), names[m[0]]) for m in alone.finditer(text)]
    out: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with the text replaced, and ``entities``.

    ``entities`` lists each surrogate's kind, start and length in the new text. The same ``key``
    gives the same surrogates in every run; without it originals can't be recovered. Null
    texts stay null, texts without personal data stay as they are, repeated rows are kept.
    """
    def start():
        surrogates = Surrogates(key)

        def replace(texts: list) -> tuple[list, list]:
            done = [(None, []) if t is None else surrogates.replace(t) for t in texts]
            return [t for t, _ in done], [[dict(zip(("kind", "start", "length"), s)) for s in found] for _, found in done]

        return replace

    columns = [c for c in (keep if keep is not None else docs.columns) if c != "entities"]
    fields = f"`{text_col}` string, entities array<struct<kind: string, start: int, length: int>>"
    return (with_text_columns(docs, text_col, start, fields, columns)
            .select(*columns, "entities"))
