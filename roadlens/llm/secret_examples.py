"""Labelled findings for training the secret filter, written by rule.

All credentials here are random strings made up for training; none was ever issued.
"""

from __future__ import annotations

import random
import string

HEX, BASE62 = "0123456789abcdef", string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"

#: Names under which credentials are usually written.
SECRET_NAMES = ["token", "secret", "api_key", "apikey", "password", "passwd", "access_key", "auth_token", "client_secret",
                "private_key", "bearer", "credentials", "cred", "passphrase", "pass", "pwd", "secret_key", "TOKEN", "API_KEY", "PASSWORD", "SECRET"]
#: Names of values that look alike but are public.
PUBLIC_NAMES = ["commit", "sha256", "checksum", "md5", "digest", "revision", "uuid", "build", "etag", "version", "hash",
                "request_id", "trace", "session", "file", "image", "integrity", "COMMIT", "SHA1", "UUID"]
#: Words that make up identifiers, paths and placeholders.
WORDS = """access account action address admin agent array backup batch block browser buffer button cache client cloud
cluster code column config content context control count create custom data date debug default delete device document
domain download driver element email engine entry error event example export factory feature field file filter folder
format frame function global group handler header hello helper home host image import index input instance invalid
item job label language layout library list loader local login manager master memory message method model module
monitor name network null number object option order output package page parser path payment pipeline placeholder
plugin policy port process product profile project provider proxy query queue record region register render report
request resource response result role root route schema scope script search section server service setting share
source state static status storage string support system target task template test text theme time total train tree
update upload user value vector version video view window your here""".split()

#: Sounds that make up long words of ordinary text.
ONSETS = "b c d f g h l m n p r s t v w ch cl cr fr gr pl pr sh st str th tr".split()
NUCLEI, CODAS = "a e i o u ea io ou".split(), ["", "", "", "l", "n", "r", "s", "t", "nd", "st"]

#: Ordinary values of settings, and how letters are swapped in passwords.
LONGER = """required optional changeme disabled enabled password username something anonymous undefined production
development localhost automatic important different following available including remember information""".split()
SHORTER = """false none null empty hidden prompt basic admin public given never always today other their which about
there string bytes int32 utf-8 value lookup masked sorted unique first second third minor major bearer digest oauth2 https
x509 sha256 plain login author above below right wrong""".split()
#: Names that only contain a part of a telling one.
LIKE_SECRET_NAMES = "author authority passage passenger compass keyword keynote keyboard monkey secretary credit tokens".split()
SCHEMES = ["postgres", "mysql", "redis", "amqp", "mongodb", "https", "ftp"]
SWAPPED = {"a": "4", "e": "3", "i": "1", "o": "0", "s": "5", "t": "7"}


def labelled_findings(count: int = 5000, seed: int = 3) -> list[tuple[str, int, int, bool]]:
    """``count`` findings as (text, start, end, whether the value is a secret)."""
    draw = random.Random(seed)
    chars = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    words = lambda least, most: [draw.choice(WORDS) for _ in range(draw.randint(least, most))]

    def password() -> str:
        if draw.random() < 0.3:  # short and simple ones
            word = draw.choice([*WORDS, "".join(draw.choice(part) for _ in range(2) for part in (ONSETS, NUCLEI, CODAS))])
            swap = draw.choice("aeio")
            swapped = word[:9].replace(swap, SWAPPED[swap]) if swap in word[:9] else word[:9] + chars(string.digits, 1)
            return draw.choice([swapped.ljust(5, "1"), word[:7] + chars(string.digits, draw.randint(1, 4)), chars(BASE62, draw.randint(5, 7)) + chars(string.digits, 1)])
        word = draw.choice([w for w in WORDS if len(w) > 4])
        word = "".join(draw.choice([c, SWAPPED.get(c, c)]) for c in word).capitalize()
        mixed = word + draw.choice("!@#$%^&*-_.") + chars(BASE62, draw.randint(2, 4))
        return draw.choice([mixed, word + chars(BASE62, 4), chars(BASE62 + "!@#$%^&*", draw.randint(8, 15))]) + chars(string.digits, 1)

    def moment() -> str:
        day = [f"20{chars(string.digits, 2)}", f"{draw.randint(1, 12):02}", f"{draw.randint(1, 31):02}"]
        time = [f"{draw.randint(0, 23):02}", *(f"{draw.randint(0, 59):02}" for _ in range(2))]
        hour = draw.choice(["", "T" + time[0], "T" + "".join(time), "T" + "-".join(time), "T" + "".join(time) + "Z", "-" + "".join(time)])
        return draw.choice(["-", "-", ""]).join(day) + hour

    def private_key() -> str:
        kind = draw.choice(["", "RSA ", "EC ", "OPENSSH ", "ENCRYPTED "])
        lines = "\n".join(chars(BASE64, 64) for _ in range(draw.randint(2, 25)))
        return f"-----BEGIN {kind}PRIVATE KEY-----\n{lines}\n-----END {kind}PRIVATE KEY-----"

    def short_public() -> str:
        number = lambda n: chars(string.digits, n)
        return draw.choice([
            lambda: draw.choice(LONGER), lambda: draw.choice(LONGER).capitalize(), lambda: "".join(words(2, 2)).ljust(8, "s"),
            lambda: draw.choice("-_./").join([*words(2, 2), "main"]), lambda: f"20{number(2)}-{number(2)}-{number(2)}",
            lambda: draw.choice(SHORTER), lambda: draw.choice(SHORTER).capitalize(), lambda: draw.choice(WORDS).ljust(5, "s"), moment, moment,
            lambda: number(draw.randint(5, 12)), lambda: f"{number(1)}.{number(2)}.{number(1)}-beta{number(1)}",
            lambda: draw.choice(WORDS) + "@example.com", lambda: "$" + "_".join(words(2, 2)).upper(), lambda: "*" * 8,
            lambda: "".join(draw.choice(part) for _ in range(4) for part in (ONSETS, NUCLEI, CODAS))[:15],
        ])()

    def secret() -> str:
        made = draw.choice([
            lambda: chars(HEX, draw.choice([32, 40, 64])), lambda: chars(BASE62, draw.randint(16, 48)),
            lambda: chars(BASE64, draw.choice([40, 43, 64])) + draw.choice(["", "="]), lambda: chars(BASE62 + "_-", 32),
            lambda: "AKIA" + chars(string.ascii_uppercase + "234567", 16),
            lambda: "AKIA" + chars(string.ascii_uppercase, 16),
            lambda: chars(draw.choice([string.ascii_letters, string.ascii_lowercase]), draw.randint(16, 32)), lambda: "ghp_" + chars(BASE62, 36),
            lambda: "sk-" + chars(BASE62, 40), lambda: chars(BASE62 + "_-", draw.randint(10, 15)) + chars(string.digits, 2),
        ])()
        return made.upper() if draw.random() < 0.1 else made

    def public() -> tuple[str, str]:
        kind = draw.randrange(7)
        if kind == 0:  # hashes and identifiers
            parts = "-".join(chars(HEX, n) for n in (8, 4, 4, 4, 12))
            return draw.choice(PUBLIC_NAMES), draw.choice([parts, chars(HEX, draw.choice([32, 40, 64])), chars(BASE64, 44)])
        if kind == 1:  # paths
            end = draw.choice(["", ".py", "/2024/v2", "-1.0.4"])
            return draw.choice([*PUBLIC_NAMES, "see", "from"]), "/".join(words(3, 6)) + end
        if kind == 2:  # placeholders
            repeated = ["x" * draw.randint(16, 30), "0" * 20, "1234567890abcdef1234"]
            return draw.choice(SECRET_NAMES), draw.choice([*repeated, "_".join(["your", *words(2, 4)])])
        if kind == 3:  # identifiers in code
            made = draw.choice(["_", "-"]).join(words(3, 5)) + draw.choice(["", "2", "_v3", "64"])
            return draw.choice([*SECRET_NAMES, *PUBLIC_NAMES]), made
        if kind == 4:
            return draw.choice(PUBLIC_NAMES), "".join(w.capitalize() for w in words(3, 5)) + draw.choice(["", "1", "2024"])
        if kind == 5:  # long words, also run together
            made = "".join(draw.choice(part) for _ in range(draw.randint(6, 10)) for part in (ONSETS, NUCLEI, CODAS))
            made = draw.choice([made, made, "".join(words(3, 5))]).ljust(16, "s")
            return draw.choice([*SECRET_NAMES, *PUBLIC_NAMES, *WORDS]), draw.choice([made, made, made.capitalize(), made.upper()])
        return draw.choice([*PUBLIC_NAMES, "call", "number"]), chars(string.digits, draw.randint(16, 24))

    findings = []
    for _ in range(count):
        real = draw.random() < 0.5
        name, value = (draw.choice(SECRET_NAMES), secret()) if real else public()
        short = draw.random()
        if short < 0.3:
            value = password() if real else short_public()
            name = name if real else draw.choice([name, draw.choice(SECRET_NAMES), draw.choice(WORDS)])
        if draw.random() < 0.3:
            name = draw.choice(["aws_", "db_", "APP_", ""]) + name + draw.choice(["_id", "_PROD", "_1", "_dev", ""])
        blanks = " " * draw.choice([0, 1, 4, 12])
        sign = draw.choice([f"{blanks}= {{}}", f":{blanks}{{}}", ' = "{}"', ": {}", "={}", ' "{}"', " {}", "='{}'", '": "{}"'])
        before = " ".join(words(0, 6)) + " " + name + sign[: sign.index("{")]
        after = sign[sign.index("{") + 2 :] + " " + " ".join(words(0, 6))
        if short < 0.08:  # connection addresses
            value = value if real else draw.choice(["password", "pass", "pwd", "secret", "xxxx", "{password}", "$PASSWORD", "changeme"])
            before = " ".join(words(0, 6)) + f" {draw.choice(SCHEMES)}://{draw.choice([*WORDS, ''])}:"
            after = "@" + draw.choice(WORDS) + draw.choice(["/main", ":5432/app", ""])
        if not real and short > 0.95:
            value = draw.choice([*WORDS, *LONGER]) + chars(string.digits, draw.randint(0, 3))
            before = " ".join(words(0, 6)) + f" {draw.choice(LIKE_SECRET_NAMES)}{draw.choice([': ', ' = ', '='])}"
        if real and short > 0.95:  # these need no name beside them
            key_id = "AKIA" + chars(draw.choice([string.ascii_uppercase, string.ascii_uppercase + "234567"]), 16)
            value = draw.choice([private_key(), key_id, key_id, "ghp_" + chars(BASE62, 36)])
            before, after = draw.choice([(before, after), (" ".join(words(0, 6)) + " ", " " + " ".join(words(0, 6))), ("", "")])
        findings.append((before + value + after, len(before), len(before) + len(value), real))
    return findings
