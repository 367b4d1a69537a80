"""Replacing personal data by surrogates that look alike and stay apart.

Mail addresses, telephone, card and social security numbers, IP addresses,
account numbers, secrets and names are found by pattern. Each gets a surrogate
that depends only on a key and on the value itself, so the same person or
number reads the same all over the corpus. Surrogates keep the length, case,
script and punctuation of numbers and addresses, and the gender and script of
names. All surrogates are checked against each other and against the real
values, and drawn again until no two values share one. Everything here is
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

# Given names that are recognised before a capitalised family name, by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Anna Maria Emma Julia Laura Sophie Claire Sarah Mary Linda Susan Karen Lisa Elena Carmen Lucia Isabel Ingrid Petra Monika Camille Jeanne Alice Jane",
    ("latin", "m"): "John James Robert Michael David William Thomas Peter Paul Daniel Hans Klaus Stefan Jürgen Carlos José Luis Miguel Pedro Pierre Jean Michel Louis Jacques",
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    ("cyrillic", "m"): "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел",
}
# Syllables of made-up names; the last one carries the gender.
SYLLABLES = {"latin": "ba be lo mi ra ne do ri sa le ta vi ma ro ni ke", "cyrillic": "ба ве ло ми ра не до ри са ле та ви ма ро ни ке"}
ENDINGS = {
    ("latin", "f"): "na", ("latin", "m"): "ron", ("latin", "family"): "berg",
    ("cyrillic", "f"): "на", ("cyrillic", "m"): "рон", ("cyrillic", "family"): "енко",
}
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Señor Señora Monsieur Madame Mme Господин Госпожа"

_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names.split())
# Where a capitalised name can begin: also after scripts without capitals and after an underscore.
_START = r"(?<![\p{Lu}\p{Ll}\p{M}\p{N}])"
# Scripts written without blanks. Text of theirs in front of a mail address does not belong to it.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_LETTER = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]"
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
# In order of preference where two begin at one place. The part of a mail address before the @ has
# 64 characters at most and a host name 127 parts, which keeps long dotted texts cheap.
PATTERNS = {
    "mail": rf"(?:(?<!{_LETTER}){_LETTER}(?:{_LETTER}|[._%+-]){{0,63}}+|(?<![{_UNSPACED}])[{_UNSPACED}]++)"
            r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![A-Za-z0-9]|\.\d)",
    "phone": r"(?<![A-Za-z0-9])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "secret": r"(?<=(?i:password|passwd|secret|token|api_key|apikey)[ ]{0,2}[=:][ ]{0,2}[\"']{0,1})[^\s\"',;]{6,}"
              r"|(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})(?![A-Za-z0-9])",
    "given": rf"{_START}(?:{_GIVEN})(?= {_NAME})",
    "family": rf"(?<={_START}(?:{_GIVEN}|(?:{TITLES.replace(' ', '|')})[.]?) ){_NAME}",
}


def _first_of(*kinds: str) -> str:
    return "(?:" + "|".join(PATTERNS[k] for k in kinds) + ")"


# A secret may begin like a number or an address; it is one unless that ends where the secret would.
_WHOLE = rf"{_first_of('mail', 'ip', 'ssn', 'card', 'phone', 'account')}(?=[.)?!]*(?:[\s\"',;]|$))"
# Tried only where no ASCII letter or digit goes before, and only what can begin with that character.
ANY = (
    rf"(?<![A-Za-z0-9])(?:(?<=[=:][ ]{{0,2}}[\"']{{0,1}}|(?=AKIA|gh|sk-))(?!{_WHOLE}){_first_of('secret')}"
    rf"|(?=[0-9+(]){_first_of('ip', 'ssn', 'card', 'phone')}|(?=[A-Z]){_first_of('account')}"
    rf"|(?=\p{{Lu}}){_first_of('given', 'family')}|{_first_of('mail')})"
)


def _kind(value: Column) -> Column:
    """Type of a found value; what no other pattern fits is a secret."""
    kind = F.lit("secret")
    for name in ("family", "given", "phone", "card", "account", "ssn", "ip", "mail"):
        pattern = {"family": _NAME, "given": f"(?:{_GIVEN})"}.get(name, PATTERNS[name])
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _core(kind: Column, value: Column) -> Column:
    """What identifies a value however it is written: numbers by their digits, the rest in lower case."""
    return F.when(kind.isin("card", "phone", "ssn", "account"), F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))).when(
        kind == "secret", value).otherwise(F.lower(value))


def _draws(key: str, *parts: Column) -> Column:
    """A keyed digest as hexadecimal digits; the value's surrogate is read off it."""
    return F.sha2(F.concat_ws("\x00", F.lit(key), *parts), 512)


def _number(digest: Column, i: Column) -> Column:
    """The i-th number (0 to 255) of a digest; it starts over after 64."""
    return F.conv(F.substring(digest, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(letters: str, n: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(n, F.lit(len(letters))) + 1, F.lit(1))


def _disguised(core: Column, digest: Column) -> Column:
    """Every digit and letter replaced by one of its kind; all else stays."""
    def swap(char: Column, i: Column) -> Column:
        n = _number(digest, i)
        return (
            F.when(char.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string")).when(char.rlike("[a-z]"), _pick("abcdefghijklmnopqrstuvwxyz", n))
            .when(char.rlike("[A-Z]"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", n))
            .when(char.rlike(r"\p{IsCyrillic}"), _pick("абвгдежзиклмнопрстуфхцчшэюя", n))
            .when(char.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", n)).otherwise(char)
        )

    return F.array_join(F.transform(F.split(core, ""), swap), "")


def _with_check_digit(digits: Column) -> Column:
    """A card number whose last digit makes the Luhn sum right."""
    body = F.reverse(F.split(F.substring(digits, F.lit(1), F.length(digits) - 1), ""))
    doubled = F.transform(body, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate(key: str, kind: Column, core: Column, attempt: Column) -> Column:
    """The surrogate drawn in one attempt.

    Short values have few surrogates of their own length. From the fourth
    attempt on, each adds a character, and numbers of an address may have three
    digits (after ten attempts it gets further numbers): no value draws forever.
    """
    digest = _draws(key, kind, core, attempt.cast("string"))
    more = F.greatest(attempt - 2, F.lit(0))
    disguised = _disguised(F.concat(core, F.repeat(F.when(kind == "secret", "x").otherwise("0"), more)), digest)
    parts = F.concat(F.split(core, r"\."), F.array_repeat(F.lit("0"), F.greatest(attempt - 9, F.lit(0))))
    octets = F.array_join(F.transform(parts, lambda o, i: (
        F.when((F.length(o) == 3) | (more > 0), 100 + F.pmod(_number(digest, i), F.lit(156))).when(F.length(o) == 2, 10 + F.pmod(_number(digest, i), F.lit(90)))
        .otherwise(1 + F.pmod(_number(digest, i), F.lit(9)))).cast("string")), ".")
    # One domain keeps one surrogate, and its last part as it is.
    domain = F.substring_index(core, "@", -1)
    host = F.regexp_extract(domain, r"^(.*)\.[^.]*$", 1)
    mail = F.concat(
        _disguised(F.concat(F.substring_index(core, "@", 1), F.repeat(F.lit("x"), more)), digest), F.lit("@"), _disguised(host, _draws(key, F.lit("domain"), host)),
        F.lit("."), F.substring_index(domain, ".", -1),
    )
    name = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        # Each further attempt has one more syllable to draw from.
        stem = F.array_join(F.transform(F.sequence(F.lit(0), 2 + attempt), _syllable(digest, syllables.split())), "")
        for role in ("f", "m", "family"):
            known = GIVEN_NAMES.get((script, role), "").lower().split()
            fits = core.isin(known) if known else kind == "family"
            written = core.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~core.rlike(r"\p{IsCyrillic}")
            name = F.when(fits & written & kind.isin("given" if known else "family"), F.concat(stem, F.lit(ENDINGS[script, role]))).otherwise(name)
    return (
        F.when(kind == "ip", octets).when(kind == "mail", mail).when(kind == "card", _with_check_digit(disguised))
        .when(kind.isin("given", "family"), name).otherwise(disguised)
    )


def _syllable(digest: Column, parts: list[str]):
    return lambda i: F.element_at(F.array(*map(F.lit, parts)), F.pmod(_number(digest, i), F.lit(len(parts))) + 1)


def _written_like(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate with the punctuation and capitals of the value it replaces."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    solid = F.when(kind.isin("card", "phone", "ssn", "account"), F.lit(r"[\p{L}\p{N}]")).otherwise(F.lit("(?s)."))

    def add(seen: Column, char: Column) -> Column:
        new = F.substring(surrogate, seen["at"], F.lit(1))
        new = F.when(F.upper(char) == char, F.when(F.lower(char) != char, F.upper(new)).otherwise(new)).otherwise(new)
        taken = F.regexp_like(char, solid)
        return F.struct(F.concat(seen["out"], F.when(taken, new).otherwise(char)).alias("out"), (seen["at"] + taken.cast("int")).alias("at"))

    # A surrogate longer than its value goes on after it.
    overlaid = F.aggregate(F.split(value, ""), start, add, lambda end: F.concat(end["out"], F.substring(surrogate, end["at"], F.length(surrogate))))
    return F.when(kind.isin("given", "family"), F.initcap(surrogate)).when(kind == "secret", surrogate).otherwise(overlaid)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, core, surrogate`` for distinct ``kind, core``; no surrogate repeats or equals a real value.

    Where values collide, the smallest keeps the surrogate and the others draw
    again, until none is left.
    """
    waiting = values.select("kind", "core").withColumn("attempt", F.lit(0)).checkpoint()
    taken = values.select("kind", F.col("core").alias("surrogate"))
    done = None
    while not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("core"), F.col("attempt"))).checkpoint()
        winners = (
            drawn.groupBy("kind", "surrogate").agg(F.min("core").alias("core"))
            .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "core", "surrogate").checkpoint()
        )
        done = winners if done is None else done.unionByName(winners)
        taken = taken.unionByName(winners.select("kind", "surrogate"))
        waiting = drawn.join(winners.select("kind", "core"), ["kind", "core"], "left_anti").select("kind", "core", (F.col("attempt") + 1).alias("attempt")).checkpoint()
    return done if done is not None else taken.withColumn("core", F.col("surrogate")).select("kind", "core", "surrogate")


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, entities``, one row per input row; the text with surrogates in place of private data.

    ``entities`` lists ``kind`` and ``surrogate`` in text order, so nothing
    real is left in the result. Texts without private data stay as they are,
    null included. The same ``key`` gives the same surrogates over one corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.withColumn("values", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    hits = found.where(F.size("values") > 0).withColumn("copy", F.sha2("text", 256)).checkpoint()

    def described(value: Column) -> Column:
        return F.transform(F.array(_kind(value)), lambda kind: F.struct(kind.alias("kind"), _core(kind, value).alias("core"), value.alias("value")))[0]

    held = hits.select("copy", F.explode(F.array_distinct(F.transform("values", described))).alias("x")).select("copy", "x.*").distinct().checkpoint()
    surrogates = assign_surrogates(held.select("kind", "core").distinct(), key)
    written = held.join(surrogates, ["kind", "core"]).select(
        "copy", F.struct("value", F.struct("kind", _written_like(F.col("kind"), F.col("value"), F.col("surrogate")).alias("surrogate"))).alias("entry")
    )
    by_text = written.groupBy("copy").agg(F.map_from_entries(F.collect_list("entry")).alias("new"))
    pieces = F.split("text", ANY, -1)
    entities = F.transform("values", lambda v: F.element_at("new", v))
    changed = hits.join(by_text, "copy").select("id", "text", pieces.alias("pieces"), entities.alias("entities")).select(
        "id", F.array_join(F.transform("pieces", lambda piece, i: F.concat(piece, F.coalesce(F.get("entities", i)["surrogate"], F.lit("")))), "").alias("text"),
        "entities",
    )
    clean = texts.where(~F.coalesce(F.col("text").rlike(ANY), F.lit(False))).withColumn(
        "entities", F.array().cast("array<struct<kind:string,surrogate:string>>"))
    return clean.unionByName(changed).withColumnRenamed("id", id_col)
