"""Replace personal data by made-up values of the same type and form.

Every detected entity gets a surrogate from a keyed permutation of all values of its
form: letters stay letters, digits digits, an address an address, a first name a
name of the same gender and script. Equal entities get equal surrogates wherever
they occur, and since a permutation never sends two values to one, different
entities keep different surrogates. A draw that collides with what it must not be,
such as a card number without its check digit, is permuted again.
Where a document has a full name, its parts are replaced wherever they stand alone.
Documents are rewritten where they are read, without a shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LOWER, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
CYRILLIC = "абвгдежзийклмнопрстуфхцчшщыьэюя"
ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüý"

# Letters and groups of letters that can stand for each other in a surname that is still
# spoken easily: vowels, consonants at its beginning, and consonants after a vowel.
VOWELS = "a e i o u ai au ea ee ei eu ie oa oo ou".split()
OPENINGS = """b c d f g h j k l m n p r s t v w y z bl br ch cl cr dr fl fr gl gr kl kn kr ng pl pr sh sk sl sm sn sp st sw th tr
    chr sch scr shr spr str thr schl schm schn schr schw""".split()
LATER = """b c d f g h k l m n p r s t v w y z bb bl br ch ck ct dd dr dt ff ft gg gl hl hm hn hr ht lb ld lf lg lk ll lm ln lp ls lt
    lv mb mm mp ms nd ng nk nn ns nt nz pp pr ps rd rg rk rl rm rn rr rs rt rv rz sh sk sm sp ss st th tr tt tz wn
    cht cks ldr lst mps ndr ngs ngt nst rst rth str tch""".split()

# Common first names, by gender and script.
FIRST_NAMES = {
    "female latin": """Anna Maria Laura Julia Sarah Emma Sophie Clara Elena Lucia Carmen Camille Chloe Ingrid Greta
        Alice Emily Grace Hannah Isabel Jane Kate Lisa Mary Nina Olivia Paula Rose Susan Teresa
        Abigail Adriana Agnes Alexandra Alicia Alina Amanda Amelia Amélie Amy Ana Andrea Angela Anja Anke Anne Annette
        Annie Antonia Astrid Audrey Ava Barbara Beatrice Beatriz Bella Bernadette Beth Betty Birgit Brenda Brigitte
        Carla Carol Carolina Caroline Catherine Cecilia Charlotte Chiara Chloé Christa Christina Christine Claire
        Claudia Cristina Cynthia Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith Elisa Elisabeth Elise
        Elizabeth Elke Ella Ellen Élodie Erika Esther Eva Evelyn Fatima Fiona Florence Frances Francesca Françoise
        Franziska Frieda Gabriela Gabriele Georgia Gisela Gloria Hanna Heather Heike Helen Helena Helga Inés Inge Irene
        Isabella Isabelle Jacqueline Janet Janice Jasmin Jennifer Jessica Joan Joanna Johanna Josefina Joyce
        Juana Judith Judy Julie Juliette Karen Karin Katharina Katherine Kathleen Kathryn Katja Kelly Kerstin Kimberly
        Kristin Lara Lauren Lea Léa Lena Leonie Linda Lola Louise Lucy Luisa Lydia Madison Magdalena Manon Margaret
        Margarita Marie Marina Marion Marta Martha Martina Megan Melanie Melissa Mercedes Mia Michelle Mónica Monica
        Monika Nadine Nancy Natalia Natalie Nathalie Nicole Nora Pamela Patricia Petra Pilar Rachel Raquel Rebecca
        Regina Renate Rita Rocío Rosa Ruth Sabine Sabrina Samantha Sandra Sara Sharon Shirley Silvia Simone Sofía Sofia
        Sonia Sophia Stefanie Stephanie Susanne Sylvie Tanja Tina Ursula Ute Valentina Valérie Vanessa Vera Veronica
        Victoria Virginia Wendy Yvonne Zoe""".split(),
    "male latin": """John Peter Paul Thomas Michael David James Robert Carlos Juan Pedro Luis Pierre Jean Louis Hans
        Karl Stefan Martin Daniel George Henry Jack Oliver Simon Mark Victor William Andrew Frank
        Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Álvaro Andreas Andrés André
        Anthony Antoine Antonio Armin Arnold Arthur Axel Ben Benjamin Bernard Bernd Bill Björn Bob Brandon Brian
        Bruce Bruno Bryan Carl Charles Chris Christian Christoph Christopher Claude Claus Daniele Dennis Diego Dieter
        Dirk Donald Douglas Dylan Edgar Eduardo Edward Emil Enrique Eric Erich Erik Ernst Ethan Étienne Eugene Fabian
        Felipe Felix Fernando Florian Francesco Francisco François Franz Fred Frédéric Friedrich Fritz Gabriel Gary
        Georg Georges Gerald Gerhard Gilbert Giovanni Giuseppe Gregory Guillaume Günter Gustav Harald Harold Harry
        Heinrich Heinz Helmut Herbert Hermann Horst Howard Hugo Ian Ignacio Isaac Ivan Jacob Jacques Jaime Jakob Jan
        Jason Javier Jeffrey Jens Jeremy Jerry Jesse Jim Joachim Joe Joel Johann Johannes Jonas Jonathan Jordi Jorge
        José Joseph Joshua Josef Julian Julien Jürgen Justin Keith Kenneth Kevin Klaus Konrad Kurt Kyle Larry Lars
        Laurent Lawrence Leo Leon Leonard Lorenzo Luca Lucas Ludwig Lukas Manfred Manuel Marc Marcel Marco Marcos Mario
        Markus Marvin Mathieu Matteo Matthew Matthias Max Maximilian Miguel Mike Mohamed Mohammed Muhammad Nathan
        Nicholas Nicolas Niklas Noah Norbert Olaf Olivier Oscar Otto Pablo Pascal Patrick Philip Philipp Philippe Rafael
        Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Roberto Roger Roland Rolf Ronald Roy Rudolf Russell
        Ryan Samuel Scott Sean Sebastian Sergio Stephan Stephen Steve Steven Sven Terry Théo Theodor Thierry Tim Timothy
        Tobias Tom Tomás Tyler Ulrich Uwe Vincent Walter Wayne Werner Wolfgang Xavier Yves Zachary""".split(),
    "female asian": """Aisha Akiko Amina Ananya Anjali Ayşe Deepa Divya Fatma Hana Hiroko Indira Jiyoung Kavita Keiko Khadija
        Lakshmi Layla Leila Mariam Mei Meera Minji Nasreen Neha Noor Pooja Priya Sakura Shreya Sunita Xiaoling Yasmin Yoko
        Yuki Zainab Zeynep""".split(),
    "male asian": """Ahmed Ahmet Akira Ali Amir Amit Arjun Arun Chen Daichi Deepak Haruto Hassan Hiroshi Hussein Ibrahim Jiho
        Karim Kenji Khalid Mahmoud Mehmet Minjun Mustafa Omar Rahul Rajesh Ravi Rohan Sanjay Satoshi Suresh Takashi Tariq
        Vijay Vikram Wei Xiaoming Yusuf Zhiwei""".split(),
    "female cyrillic": """Анна Мария Елена Ольга Наталья Ирина Светлана Татьяна Екатерина Юлия Александра Алина Анастасия
        Валентина Валерия Вера Виктория Галина Дарья Евгения Ксения Лариса Любовь Людмила Марина Надежда Нина Полина
        София Тамара""".split(),
    "male cyrillic": """Иван Пётр Сергей Алексей Дмитрий Андрей Николай Михаил Владимир Павел Александр Антон Артём Борис
        Вадим Валерий Василий Виктор Виталий Вячеслав Георгий Григорий Денис Евгений Игорь Илья Кирилл Константин Максим
        Олег Роман Юрий""".split(),
}
_GROUP_OF = {name: group for group, names in FIRST_NAMES.items() for name in names}

# Words between first name and surname that belong to no one.
PARTICLES = frozenset("van von der den de del della la las los le di da dos du zu zur ten ter".split())
# Words that begin a new phrase after a first name.
_NO_SURNAME = """The This That These Those And But Or For With From Of To In On At By Is Was Has Had Are Not He She It They We
    You Der Die Das Und Ist Et Est""".split()
# Words that make a place or a thing of the first name before them.
_NO_SURNAME += """Airport Avenue Bay Beach Boulevard Building Cathedral Centre Center City College County Day Falls Festival
    Foundation Garden Gardens Harbour Highway Hospital Hotel Institute Island Islands Lake Library Line Memorial Mountains
    Museum Palace Period Prize River School Square Stadium Station Street Theatre Theater Tower University""".split()
# Forms of address before a name; they stay as they are.
TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Professor Herr Frau Monsieur Madame Mme Señor Señora Sra Signor Signora".split())
_ROADS = "Street|Road|Avenue|Lane|Boulevard|Drive|Court|Terrace"
_BIG, _SMALL = "A-ZÀ-ÖØ-ÞČĐŁŃŚŞŠŹŻŽ", "a-zß-öø-ÿāăąćčďđēęěğīıłńňőřśşšťūůűźżž"


def _first_names() -> str:
    """Pattern of the listed first names, branching at the first letter."""
    letters: dict[str, list[str]] = {}
    for name in sorted(_GROUP_OF, key=len, reverse=True):
        letters.setdefault(name[0], []).append(name[1:])
    return "(?:" + "|".join(f"{letter}(?:{'|'.join(rests)})" for letter, rests in letters.items()) + ")"


_FIRST = rf"{_first_names()}\b"
_TITLE = rf"(?:{'|'.join(sorted(TITLES))})\b\.?"
# Part of a surname, such as Schmidt, McDonald or O'Neil.
_PART = rf"(?:[{_BIG}](?:['’][{_BIG}])?[{_SMALL}]+(?:[{_BIG}][{_SMALL}]+)?|[А-ЯЁ][а-яё]+)"
_PARTICLE = "(?:" + "|".join(f"[{p[0].upper()}{p[0]}]{p[1:]}" for p in sorted(PARTICLES)) + ")"
# Digits of a phone number may have up to three of these signs between them.
_GAP = r"[ .\-/()]{0,3}"
# Sixteen digits in fours, or without signs, are a card.
_NO_CARD = r"(?!(?:\d{4}[ \-]?){3}\d{4}(?!\d))"
_ABROAD = rf"(?:\+|(?<![\w.,+\-/]){_NO_CARD}00)"
_PHONES = (
    # With a country code: +1 and ten digits, other countries, and short numbers.
    rf"{_ABROAD}1(?:{_GAP}\d){{10}}(?!\d)",
    rf"{_ABROAD}[2-9](?:{_GAP}\d){{8,14}}(?!\d)",
    r"\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,4}\b",
    # Area code of three digits, as in North America.
    r"\(\d{3}\)[ .\-]?\d{3}[ .\-]?\d{4}\b",
    r"(?<![\w.,+\-/])(?:1[ .\-])?(?:\([2-9]\d\d\)[ .\-]?|[2-9]\d\d[ .\-])\d{3}[ .\-]\d{4}\b(?![.\-]\d)",
    # Area code that begins with 0, but no date such as 01.02.2024.
    rf"(?<![\w.,:+\-/]){_NO_CARD}(?!\d\d(?P<sign>[ .\-/])\d\d(?P=sign)\d{{4}}\b)\(?0[1-9](?:{_GAP}\d){{7,10}}\b(?![.\-]\d)",
)
# Country codes of one and two digits; all others have three.
_SHORT_CODES = frozenset("""1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64
    65 66 81 82 84 86 90 91 92 93 94 95 98""".split())

PATTERNS = {
    "email": r"[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?<=[\"'=: ])[0-9a-f]{32,64}\b|\b[0-9a-f]{32,64}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ipv6": r"\b(?=[0-9A-Fa-f]{1,4}:)(?<![:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    # Long words of capitals and at least three digits, as access keys are.
    "token": r"\b(?=\w{20})(?=(?:[A-Za-z_]*\d){3})(?=[a-z\d_]*[A-Z])[A-Za-z\d_]+\b",
    "address": rf"\b(?=\d)(?<![.,\-/])(?!(?:19|20)\d\d )\d{{1,5}}[a-z]?(?: {_PART}){{1,3}}? (?:{_ROADS})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": rf"(?=[+(\d])(?:{'|'.join(_PHONES)})",
    "card": r"(?<![\d\-])\d(?:[ \-]?\d){12,18}(?![\d\-]*\d)",
    "name": rf"\b(?=[{_BIG}А-ЯЁ])(?:{_TITLE}(?: {_FIRST}| [{_BIG}]\.| {_PART}(?= {_PART}))?|{_FIRST}(?:-{_FIRST})?)"
            rf"(?: {_FIRST}| [{_BIG}]\.)*(?: {_PARTICLE})* (?!(?:{'|'.join(_NO_SURNAME)})\b){_PART}(?:-{_PART})*\b",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_ALONE = re.compile(rf"\b(?:{_PART}|[{_BIG}](?:['’]?[{_BIG}])+|[А-ЯЁ]{{2,}})\b")


def permuted(value: int, size: int, key: bytes, form: str) -> int:
    """Image of ``value`` under a keyed permutation of 0 to ``size`` - 1.

    A Feistel network on the next even number of bits, walked until it lands in the
    range again, puts all values on one circle; the image is the next one on it, so
    no value stays what it is unless it is the only one.
    """
    half = max(1, (size.bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(part: int, turn: int) -> int:
        seed = f"{form}|{size}|{turn}|{part}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest(), "big") & mask

    def walk(x: int, turns: list[int], back: bool) -> int:
        while True:
            left, right = x >> half, x & mask
            for turn in turns:
                if back:
                    left, right = right ^ mix(left, turn), left
                else:
                    left, right = right, left ^ mix(right, turn)
            x = left << half | right
            if x < size:
                return x

    turns = list(range(6))
    return walk((walk(value, turns, False) + 1) % size, turns[::-1], True)


def _redrawn(text: Sequence[str], key: bytes, form: str, alphabets: Sequence[Sequence[str] | None],
             valid: Callable[[str], bool] = lambda t: True) -> str:
    """``text`` with the characters, or groups of them, that have an alphabet permuted together."""
    places = [(i, a) for i, a in enumerate(alphabets) if a]
    size = 1
    for _, alphabet in places:
        size *= len(alphabet)
    shape = "".join("." * len(c) if a else c for a, c in zip(alphabets, text))
    chars = list(text)
    value = 0
    for i, alphabet in places:
        value = value * len(alphabet) + alphabet.index(text[i])
    while True:
        value = permuted(value, size, key, f"{form}|{shape}")
        rest = value
        for i, alphabet in reversed(places):
            rest, at = divmod(rest, len(alphabet))
            chars[i] = alphabet[at]
        if valid("".join(chars)):
            return "".join(chars)


def _alphabet(char: str) -> str | None:
    return next((a for a in (DIGITS, LOWER, CYRILLIC, ACCENTED) if char in a), None)


def _with_case(surrogate: str, original: str) -> str:
    return "".join(s.upper() if o.isupper() else s for s, o in zip(surrogate, original))


def passes_check(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers carry."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _letters(text: str, key: bytes, form: str) -> str:
    small = text.lower()
    if len(small) != len(text):
        small = text
    return _with_case(_redrawn(small, key, form, [_alphabet(c) for c in small]), text)


def _sounds(at: int, letters: str) -> tuple[str, ...] | None:
    """What can take the place of ``letters`` of a surname, if they are a known group."""
    group = next((g for g in (VOWELS, OPENINGS if at == 0 else LATER) if letters in g), None)
    return group and tuple(g for g in group if len(g) == len(letters))


def _surname(part: str, key: bytes) -> str:
    """Surrogate of a surname, group by group; unknown groups of letters stay, unless there are no others."""
    small = part.lower()
    groups = re.findall("[aeiou]+|[b-df-hj-np-tv-z]+|.", small)
    known = [_sounds(i, g) or (_alphabet(g) if len(g) == 1 else None) for i, g in enumerate(groups)]
    if len(small) != len(part) or not any(known):
        return _letters(part, key, "surname")
    return _with_case(_redrawn(groups, key, "surname", known), part)


def _digits(text: str, key: bytes, form: str, valid=lambda t: True) -> str:
    digits = "".join(c for c in text if c.isdigit())
    new = iter(_redrawn(digits, key, form, [DIGITS] * len(digits), valid))
    return "".join(next(new) if c.isdigit() else c for c in text)


@lru_cache(maxsize=50_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity; the same for the same kind, text and key.

    Upper and lower case of an address, and blanks and signs in a number, do not
    matter to the draw and are carried over.
    """
    if kind == "email":
        body, _, ending = text.rpartition(".")
        return _letters(body, key, f"email.{ending.lower()}") + "." + ending
    if kind == "secret":
        return _redrawn(text, key, kind, [HEX] * len(text))
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, permuted(value, 1 << 32, key, kind).to_bytes(4, "big")))
    if kind == "card":
        real = passes_check("".join(c for c in text if c.isdigit()))
        return _digits(text, key, kind, valid=lambda t: passes_check(t) == real)
    if kind == "phone":
        return _phone(text, key)
    if kind == "iban":
        return text[:2] + _letters(text[2:], key, f"iban {text[:2]}")
    if kind == "ipv6":
        return _with_case(_redrawn(text.lower(), key, kind, [None if c == ":" else HEX for c in text]), text)
    if kind == "token":
        known = re.match(r"A[KS]IA|(?:[a-z]{2,4}_)*", text).end()
        return text[:known] + _letters(text[known:], key, f"token {text[:known]}")
    if kind == "address":
        number, *street, road = text.split(" ")
        return " ".join([_digits(number, key, "house"), *[_surname(word, key) for word in street], road])
    *given, last = text.split(" ")
    given = [re.sub(r"[^\-]+", lambda part: _given(part.group(), key), word) for word in given]
    return " ".join([*given, re.sub(r"[^\-]+", lambda part: _surname(part.group(), key), last)])


def _phone(text: str, key: bytes) -> str:
    """Surrogate of a phone number; country code and leading zeros stay.

    Numbers are drawn by country code and the digits after it, without the zero that
    is only dialled within a country. Ten digits without a code are North American.
    """
    digits = "".join(c for c in text if c.isdigit())
    abroad = text.startswith("+") or digits.startswith("00")
    start = 2 if abroad and not text.startswith("+") else 0
    if abroad:
        code = next((digits[start:start + n] for n in (1, 2) if digits[start:start + n] in _SHORT_CODES),
                    digits[start:start + 3])
        start += len(code)
        start += "(0)" in text and digits[start:start + 1] == "0"
    elif digits.startswith("0"):
        code, start = "0", 1
    else:
        code, start = "1", len(digits) - 10
    area = code != "0" or digits[1:2] == "0"
    new = _redrawn(code + digits[start:], key, "phone", [None] * len(code) + [DIGITS] * (len(digits) - start),
                   lambda t: area or t[1] != "0")
    rest = iter(digits[:start] + new[len(code):])
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _given(part: str, key: bytes) -> str:
    """Surrogate of a first name or an initial; particles and titles stay."""
    if part.lower() in PARTICLES or part.rstrip(".") in TITLES:
        return part
    if part not in _GROUP_OF:
        return _letters(part, key, "initial") if part.endswith(".") else _surname(part, key)
    names = FIRST_NAMES[_GROUP_OF[part]]
    return names[permuted(names.index(part), len(names), key, _GROUP_OF[part])]


def _parts(names: list[tuple[str, str]]) -> dict[str, str]:
    """Surrogate of each part of ``names`` (full name and surrogate), by the part in small letters."""
    parts: dict[str, str] = {}
    for name, new in names:
        for old, part in zip(re.split("[ -]", name), re.split("[ -]", new)):
            if old != part and not old.endswith("."):
                parts.setdefault(old.lower(), part)
    return parts


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """``text`` with surrogates, and each replaced entity's kind, place and surrogate."""
    if not text:
        return text, []
    finds = [(m.start(), m.end(), m.lastgroup, surrogate(m.lastgroup, m.group(), key)) for m in _FIND.finditer(text)]
    parts = _parts([(text[start:end], new) for start, end, kind, new in finds if kind == "name"])
    if parts:
        borders = [0, *(place for start, end, _, _ in finds for place in (start, end)), len(text)]
        for begin, stop in zip(borders[::2], borders[1::2]):
            for m in _ALONE.finditer(text, begin, stop):
                new = parts.get(m.group().lower())
                if new:
                    finds.append((m.start(), m.end(), "name", new.upper() if m.group().isupper() else new))
        finds.sort()
    out, found, at, length = [], [], 0, 0
    for start, end, kind, new in finds:
        out += [text[at:start], new]
        length += start - at
        found.append({"kind": kind, "start": length, "surrogate": new})
        length += len(new)
        at = end
    return "".join(out) + text[at:], found


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col`` and a column ``replaced``.

    ``replaced`` lists kind, place in the new text and surrogate of each entity. The
    key, of at most 64 bytes, is the secret that ties surrogates to entities: the same
    key gives the same surrogates in every run. Null texts stay null. A column of ``docs`` named
    ``replaced`` is overwritten.
    """
    secret = key.encode()

    @F.arrow_udf("struct<text:string,found:array<struct<kind:string,start:bigint,surrogate:string>>>")
    def rewrite(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("surrogate", pa.string())])))])
        for texts in batches:
            rows = (replace_entities(t.as_py(), secret) for t in texts)
            yield pa.array([{"text": text, "found": found} for text, found in rows], kind)

    out = docs.withColumn("replaced", rewrite(F.col(text_col)))
    return out.withColumn(text_col, F.col("replaced.text")).withColumn("replaced", F.col("replaced.found"))
