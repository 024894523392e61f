"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their format's validation, dates, mail addresses and credentials are replaced
by others of the same form.  The replacement is a keyed permutation (a Feistel network) of all values
of that form, so equal values stay equal across documents, different ones stay
different, and without the key none can be traced back.
"""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.corpus import SLICE, documents

log = logging.getLogger(__name__)

#: Session setting that holds the secret key.
KEY_CONF = "spark.brasa.pseudonyms.key"
#: Used where none is given, for repeatable trials.  Anyone can trace values back that it replaced.
TRIAL_KEY = b"not a secret"
ROUNDS = 10

_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_PLACE = {c: (a, i) for a in _ALPHABETS for i, c in enumerate(a)}


def permute(value: int, left: int, right: int, key: bytes, what: str) -> int:
    """A keyed permutation of the numbers below ``left * right``."""
    a, b = divmod(value, right)
    for i in range(ROUNDS):
        digest = hashlib.blake2b(f"{what}:{i}:{b}".encode(), key=key, digest_size=32).digest()
        a, b, left, right = b, (a + int.from_bytes(digest)) % left, right, left
    return a * right + b


def permute_text(value: str, key: bytes, what: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permute the letters and digits of ``value``, each within its kind, among valid values of its form."""
    form = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))
    at = [i for i, c in enumerate(value) if c in _PLACE]
    if not at:
        return value
    sizes = [len(_PLACE[value[i]][0]) for i in at]
    left, right = prod(sizes[:len(at) // 2]), prod(sizes[len(at) // 2:])
    while True:  # walks along the permutation's cycle, on which at least the value itself is valid
        number = 0
        for i, size in zip(at, sizes):
            number = number * size + _PLACE[value[i]][1]
        number, out = permute(number, left, right, key, f"{what}:{form}"), list(value)
        for i, size in zip(reversed(at), reversed(sizes)):
            number, digit = divmod(number, size)
            out[i] = _PLACE[value[i]][0][digit]
        value = "".join(out)
        if valid(value):
            return value


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban(value: str) -> bool:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def phone(digits: str) -> bool:
    """Ten digits of the North American plan."""
    return digits[0] > "1" and digits[3] > "1" and digits[1:3] != "11" and digits[4:6] != "11"


def social_number(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


_FIRST, _LAST = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
#: Forms of each kind of date, in the order tried; {} are the signs between the parts.
_FORMS = {"iso": ["%Y{}%m{}%d"], "day": ["%d{}%m{}%Y", "%m{}%d{}%Y"], "named": ["%d{}%B{}%Y", "%d{}%b{}%Y", "%B{}%d{}%Y", "%b{}%d{}%Y"]}
_MONTH = "(?:" + "|".join([*calendar.month_name[1:], *calendar.month_abbr[1:]]) + ")"
#: Calling codes of one and two digits; all others have three.
_COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

#: In the order tried; (?<!...) and (?!...) keep them from matching inside longer numbers.
_NUMBERS = re.compile(rf"""(?<![\w.])(?:
    (?P<iban>[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?) |
    (?P<card>\d(?:[ -]?\d){{12,18}}) |
    (?P<iso>\d{{4}}[-/.]\d{{2}}[-/.]\d{{2}}) | (?P<day>\d{{1,2}}[-/.]\d{{1,2}}[-/.]\d{{4}}) |
    (?P<named>\d{{1,2}}[ ]{_MONTH}[ ]\d{{4}} | {_MONTH}[ ]\d{{1,2}},?[ ]\d{{4}}) |
    (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}}) |
    (?P<ssn>\d{{3}}-\d{{2}}-\d{{4}}) |
    (?P<phone>(?:\d{{3}}[ .-]?\d{{3}}[ .-]\d{{4}})) )(?:(?!\w|\.\d)|(?=T\d\d:))
    | (?<!\w)(?:\+?1[ .-]?)?(?P<area>\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}})(?!\w)
    | (?<!\w)\+1[ .-]?(?P<american>\d{{3}}[ .-]?\d{{3}}[ .-]?\d{{4}})(?!\w)
    | (?<!\w)\+(?P<country>{_COUNTRY})(?P<abroad>(?:[ .-]?\d){{7,12}})(?!\w)""", re.X)
#: What a run of digit groups can begin with if it isn't valid as a whole, in the order tried.
_PARTS = [re.compile(rf"(?P<{kind}>{form})(?!\w|\.\d)") for kind, form in (
    ("iso", r"\d{4}[-/.]\d{2}[-/.]\d{2}"), ("day", r"\d{1,2}[-/.]\d{1,2}[-/.]\d{4}"), ("ssn", r"\d{3}-\d{2}-\d{4}"),
    ("phone", r"\d{3}[ .-]?\d{3}[ .-]\d{4}"), *(("card", rf"\d(?:[ -]?\d){{{n - 1}}}") for n in range(19, 12, -1)),
    *(("iban", rf"[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]){{{n - 4}}}") for n in range(34, 14, -1)))]
_GROUP = re.compile(r"\W*\w+")
_MAIL = re.compile(r"(?<![\w.+-])([A-Za-z0-9][\w.+-]{0,63})@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
_SECRET = re.compile(r"\b(AKIA)([A-Z0-9]{16})\b|(?i:\b((?:api[_-]?key|token|secret|password|passwd)\s*[=:]\s*[\"']?))"
                     r"((?=[^\s\"',;<>&]*\d)[^\s\"',;<>&]{5,}[A-Za-z0-9]|[A-Za-z0-9+/_-]{8,})")


@dataclass
class Pseudonyms:
    key: bytes = TRIAL_KEY
    known: dict[str, str] = field(default_factory=dict)

    def _digits(self, value: str, what: str, valid: Callable[[str], bool], kept: int = 0) -> str | None:
        """``value`` with other letters and digits after the first ``kept``, or None if it isn't valid."""
        plain = re.sub(r"[^A-Za-z0-9]", "", value)
        if not valid(plain):
            return None
        head, rest = plain[:kept], plain[kept:]
        new = iter(head + permute_text(rest, self.key, what + head, lambda x: valid(head + x)))
        return "".join(next(new) if c.isalnum() else c for c in value)

    def _date(self, value: str, kind: str) -> str | None:
        """Another date in the same form; one without leading zeros gets none."""
        signs = re.findall("[^A-Za-z0-9]+", value)
        for form in _FORMS[kind]:
            form = form.format(*signs)
            try:
                day = dt.datetime.strptime(value, form).date().toordinal() - _FIRST
            except ValueError:
                continue
            if not 0 <= day <= _LAST - _FIRST:
                return None
            while True:
                day = permute(day, 271, 270, self.key, "date")  # just above the number of days
                if day <= _LAST - _FIRST:
                    new = dt.date.fromordinal(day + _FIRST).strftime(form)
                    return re.sub(r"\b0", "", new) if re.search(r"\b\d\b", value) else new
        return None

    def _ip(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        number = permute(int.from_bytes(bytes(parts)), 1 << 16, 1 << 16, self.key, "ip")
        return ".".join(map(str, number.to_bytes(4)))

    def _number(self, m: re.Match) -> str | None:
        kind = m.lastgroup
        value = m[kind]
        if kind == "iban":
            new = self._digits(value, "iban ", iban, kept=2)
        elif kind == "card":
            new = self._digits(value, "card", luhn)
        elif kind in _FORMS:
            new = self._date(value, kind)
        elif kind == "ip":
            new = self._ip(value)
        elif kind == "ssn":
            new = self._digits(value, "ssn", social_number)
        elif kind == "abroad":
            new = self._digits(value, f"phone {m['country']}", lambda _: True)
        elif kind in ("area", "american") and not phone(re.sub(r"\D", "", value)):  # brackets or country code mark it as a phone number all the same
            new = self._digits(value, "phone", lambda x: not phone(x))
        else:
            new = self._digits(value, "phone", phone)
        if new is None:
            return None
        self.found += 1
        return m[0].replace(value, new)

    def _numbers(self, text: str) -> str:
        """Where a match isn't valid, its beginning may be; if not, the search goes on after its first group."""
        out, done, at = [], 0, 0
        while m := _NUMBERS.search(text, at):
            new = self._number(m)
            if new is None and m.lastgroup in ("card", "iban"):
                for part in _PARTS:
                    if (shorter := part.match(text, m.start())) and (new := self._number(shorter)) is not None:
                        m = shorter
                        break
            if new is None:
                at = _GROUP.match(text, m.start()).end()
            else:
                out += [text[done:m.start()], new]
                done = at = m.end()
        return "".join([*out, text[done:]])

    def _mail(self, m: re.Match) -> str:
        self.found += 1
        name, _, last = m[2].rpartition(".")
        return f"{permute_text(m[1], self.key, 'name')}@{permute_text(name, self.key, 'host')}.{last}"

    def _secret(self, m: re.Match) -> str:
        self.found += 1
        return (m[1] or m[3]) + permute_text(m[2] or m[4], self.key, "secret")

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        self.found = 0
        if "=" in text or ":" in text or "AKIA" in text:
            text = _SECRET.sub(self._secret, text)
        if "@" in text:
            text = _MAIL.sub(self._mail, text)
        if _DIGIT.search(text):
            text = self._numbers(text)
        return text, self.found


_DIGIT = re.compile("[0-9]")


def pseudonymise(text: str | Column, key: bytes = TRIAL_KEY) -> Column:
    """A struct of ``text`` with pseudonyms and ``n_replaced``.  Null stays null, with 0 replaced."""
    def run(column: pa.Array) -> pa.Array:
        names = Pseudonyms(key)
        rows = [(None, 0) if x is None else names.replace(x) for at in range(0, len(column), SLICE)
                for x in column.slice(at, SLICE).to_pylist()]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                           pa.array([r[1] for r in rows], pa.int64())], names=["text", "n_replaced"])

    return F.arrow_udf(run, "text string, n_replaced long")(text)


def session_key(spark: SparkSession) -> bytes:
    """The key that the session's settings name, or the trial key with a warning."""
    secret = spark.conf.get(KEY_CONF, None)
    if not secret:
        log.warning("%s is not set: the pseudonyms of this run can be traced back", KEY_CONF)
        return TRIAL_KEY
    return hashlib.sha256(secret.encode()).digest()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced under the session's key."""
    return documents(spark, data_dir).select("doc_id", pseudonymise("text", session_key(spark)).alias("_p")).select("doc_id", "_p.*")
