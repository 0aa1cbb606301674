"""Personal data in texts, with DataFrame functions only.

Regular expressions propose spans, checksums (Luhn for payment cards, mod 97 for bank accounts)
and number limits confirm them, and words near a span adjust its score. Positions are code points,
the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from metricforge.llm.session import free_name

#: Kinds in the order in which spans with the same start are listed: pattern, a string that each match contains, base score, context words.
#: Groups repeat possessively, which needs no stack for very long matches. For bank accounts that takes in what follows
#: the number, so the pattern only proposes where one begins, and `_account` finds its end.
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    "ip": (r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, "ip|host|server|address"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "", 0.7, "card|visa|credit|payment|karte|carte|tarjeta"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
    "iban": (r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+[A-Za-z0-9]?))[A-Z]{2}", "", 0.8, "iban|bank|account|konto|compte|cuenta"),
}
#: Countries by the length of their bank account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
#: Code points before a span in which context words raise its score by CONTEXT_BONUS.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn checksum."""

    def part(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i + 1, F.lit(1))) - 48
        twice = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + part(i)) % 10 == 0


def _mod97(text: Column) -> Column:
    """Whether the characters of a bank account number leave 1 modulo 97, its first four moved to the end."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _account(text: Column) -> Column:
    """The bank account number with which `text` begins, or an empty string.

    It ends where a word does and its checksum is right: at the length of its country if possible, or else
    at the greatest length.
    """
    start = lambda countries, n: rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}"
    usual = "|".join(start(countries, n) for n, countries in ACCOUNT_LENGTHS.items())
    patterns = [usual, *(start("[A-Z]{2}", n) for n in range(34, 14, -1))]
    ends = F.array(*[F.regexp_extract(text, rf"^(?:{p})(?![A-Za-z0-9])", 0) for p in patterns])
    return F.coalesce(F.get(F.filter(ends, lambda x: (x != "") & _mod97(x)), F.lit(0)), F.lit(""))


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "iban":
        return text != ""
    digits = _digits(text)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def _spans(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind: what lies between the matches gives their positions."""
    pattern, needed, base, context = KINDS[kind]
    account = kind == "iban"
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(account)))
    if account:
        hits = F.transform(hits, _account)
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string,match:string,score:double>>")
    lengths = F.zip_with(gaps, hits, lambda g, h: F.struct(F.length(g).alias("gap"), h.alias("hit")))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["hit"])
        near = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
        bonus = F.when(F.lower(near).rlike(rf"\b(?:{context})"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(list(KINDS).index(kind)).alias("kind_no"), end.alias("end"),
            F.lit(kind).alias("kind"), x["hit"].alias("match"), (F.lit(base) + bonus).alias("score"),
        )
        right = _confirmed(kind, x["hit"])
        if account:  # another may seem to begin within a number
            right &= start >= F.coalesce(F.get(done["spans"], F.size(done["spans"]) - 1)["end"], F.lit(0))
        kept = F.when(right, F.array_append(done["spans"], span)).otherwise(done["spans"])
        # of an account, the pattern itself matches only the country
        return F.struct((start + 2 if account else end).alias("at"), kept.alias("spans"))

    found = F.aggregate(
        F.filter(lengths, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"],
    )
    likely = F.instr(text, needed) > 0 if needed else F.lit(True)
    if kind != "email":
        likely &= text.rlike(r"[0-9][^A-Za-z]{6}|[A-Z]{2}[0-9]{2}")
    return F.when(likely, found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", result: str = "personal_data") -> DataFrame:
    """`docs` with a column `result`: all spans as structs (start, kind_no, end, kind, match, score), by start and kind.

    NULL and empty texts have none. Spans of different kinds may overlap. Repeated rows stay; a
    column of that name is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(result, F.sort_array(F.concat(*[_spans(k, body) for k in KINDS])))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each span of personal data replaced by its kind in square brackets, such as `[email]`.

    Overlapping spans become one placeholder, that of the first. NULL texts stay NULL.
    """
    body, spans = F.col(text), free_name(docs, "personal_data")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(body, done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["out"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda d: F.concat(F.array_join(d["out"], ""), F.substring(body, d["at"] + 1, F.length(body)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(body)
    return find_personal_data(docs, text, spans).withColumn(text, clean).drop(spans)


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each kind it has, a digest of the pattern-based ones, and all of them as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["kind"] != "iban")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"),
        F.transform("personal_data", lambda s: s["score"]).alias("scores"),
    )
