"""Replaces personal data and secrets by surrogates of the same kind and look.

A surrogate is a keyed permutation of the entity's own characters: digits become
digits, letters become letters of their script and case, and all else stays.  A
permutation never maps two entities to the same surrogate, nor an entity to itself,
and the same entity always gets the same one, in whatever document it stands and
whatever else stands there.  Names are replaced word by word, so a surname alone
agrees with the full name.  Given names are permuted within a list of names of their
gender and script.  Anyone without the key can't undo it.

People are found by titles, by listed given names, and by what stands around two
capitalised words: an author, a verb of speech, an age.  Names of places and groups
(``Virginia Beach``) are told apart by their last word and, without a listed given
name, because the text also has one of the words in small letters.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Common given names by script and gender; a name is replaced by another one of its row.
GIVEN_NAMES = {
    "latin female": """Abigail Adriana Agnes Agnieszka Aisha Alexandra Alice Alicia Alison Amanda Amelia Amina Amy Ana Andrea Angela Anita Anja Ann
        Anna Anne Annette Antonia Astrid Audrey Ayşe Barbara Beatrice Beatriz Birgit Brenda Camille Carla Carmen Carol Caroline Catherine Cecilia
        Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cristina Deborah Denise Diana Donna Dorothy Edith Eleanor Elena Elisabeth
        Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fatma Fiona Florence Francesca Françoise Gabriela Giulia Gloria Greta Hannah
        Heather Heidi Helen Helena Ines Ingrid Irene Isabel Isabella Jacqueline Jane Janet Jennifer Jessica Joan Joanna Johanna Josephine Joyce Judith
        Julia Julie Karen Karin Katarzyna Kate Katherine Kathleen Katja Kelly Kimberly Lakshmi Laura Lauren Leila Lena Linda Lisa Louise Lucia Lucy
        Madeleine Magdalena Małgorzata Manon Margaret Maria María Marie Marta Martina Mary Megan Melissa Mia Michelle Monica Monika Nadia Nancy
        Natalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra Priya Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah
        Sharon Shirley Silvia Simone Sofia Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valeria Vanessa Victoria
        Virginia Wendy Yasmin Yuki Yvonne Zoe""",
    "latin male": """Aaron Abdul Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alexander Ali Andreas Andrew Anthony Antoine Antonio Arjun
        Arthur Benjamin Bernard Bernd Björn Brian Bruno Carl Carlos Charles Christian Christopher Claude Daniel David Dennis Diego Dieter Dmitri
        Donald Douglas Eduardo Edward Enrique Eric Erik Ernst Ethan Eugene Fabio Felix Fernando Francesco Francisco François Frederick Friedrich
        Gabriel Gary George Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Gustav Hans Harold Harry Hassan Heinrich Helmut Henri Henry Hiroshi
        Hugo Hussein Ian Ibrahim Igor Ivan Jacob Jacques Jakob James Jan Jason Javier Jean Jeffrey Jeremy Joachim João John Jonathan Jorge José Joseph
        Joshua Juan Jürgen Karl Keith Kenji Kenneth Kevin Klaus Krzysztof Lars Laurent Lawrence Leonardo Louis Luca Lucas Luis Lukas Manuel Marco
        Marek Mario Martin Matteo Matthew Matthias Mehmet Michael Michel Miguel Mohamed Mohammed Mustafa Nathan Nicholas Nicolas Noah Oliver Olivier
        Omar Oscar Pablo Patrick Paul Paulo Pedro Peter Philip Philippe Pierre Piotr Rafael Rahul Rajesh Ralph Raymond Ricardo Richard Robert Roberto
        Roger Ronald Rudolf Russell Ryan Samuel Scott Sebastian Sergio Simon Stanisław Stefan Stephen Steven Sven Takashi Thomas Timothy Tobias Tomasz
        Ulrich Vincent Vladimir Walter Werner William Wolfgang Xavier Yusuf""",
    "cyrillic female": """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна
        Зоя Ирина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Светлана София Тамара Татьяна Юлия""",
    "cyrillic male": """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий Георгий
        Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Степан Юрий""",
    "greek female": "Αγγελική Αικατερίνη Αναστασία Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία Παναγιώτα Σοφία",
    "greek male": "Αθανάσιος Αλέξανδρος Ανδρέας Αντώνιος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Κωνσταντίνος Νίκος Νικόλαος Παναγιώτης",
}
#: Names by script where no capital tells a surname from a word; two or more of them in a row are a person.
UNCASED_NAMES = {
    "arabic female": "فاطمة عائشة مريم خديجة زينب ليلى سارة نور هدى سلمى ياسمين رانيا",
    "arabic male": "محمد أحمد علي حسن حسين محمود إبراهيم يوسف عمر خالد مصطفى عبدالله سعيد طارق",
    "hebrew female": "שרה רחל מרים אסתר חנה יעל נועה תמר מיכל רבקה",
    "hebrew male": "דוד משה יוסף אברהם יעקב יצחק דניאל אורי יונתן שמואל",
    "hebrew family": "כהן לוי מזרחי פרץ ביטון אברהמי פרידמן שפירא גולדברג רוזנברג",
    "devanagari female": "प्रिया सुनीता अनीता सीता गीता पूजा नेहा कविता रेखा मीना",
    "devanagari male": "राजेश सुरेश रमेश अमित राहुल विजय संजय अनिल मोहन राम",
    "devanagari family": "शर्मा वर्मा सिंह कुमार गुप्ता पटेल यादव मिश्रा जोशी चौधरी",
}
#: Last words of names of places, groups and things that begin like a person's name.
NOT_PEOPLE = """Academy Airlines Airport Avenue Award Awards Bank Bay Beach Boulevard Bridge Building Castle Cathedral Center Centre Christians Church City Club
    College Company Corporation County Court Creek Cup Day Democrat Democrats District Electric Falls Foundation Garden Gardens Group Hall Harbor Harbour
    Heights Highway Hill Hills Hospital Hotel House Industries Institute Island Islands Lake Lane Library Line Market Memorial Motors Museum Parish Park Party Peak
    Place Plaza Point Press Prize Province Republic River Road School Science Sea Shore Society Springs Square Stadium Station Street Studios Systems
    Temple Theatre Tower Trust Tunnel University Valley Village Wing"""
#: Words right before a person's name, and words right after one.
BEFORE_PEOPLE = """author by colleague daughter dear director editor founder friend husband manager mother father minister named neighbour neighbor nurse
    president professor sister brother son teacher wife"""
AFTER_PEOPLE = """added agreed announced argued asked believes called claimed died explained explains joined laughed lives moved replied resigned retired
    said says smiled teaches thinks told wants who whose wrote"""
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora г-н г-жа"
#: Letters that may stand for each other: vowels and consonants of each script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
HEX = "0123456789abcdef"



def _any_of(names: Iterable[str]) -> str:
    """A pattern for all words of ``names``, which looks at their first letters first."""
    words = {w for n in names for w in n.split()}
    return "|".join(f"{c}(?:{'|'.join(sorted(w[1:] for w in words if w[0] == c))})" for c in sorted({w[0] for w in words}))


_MARKS = "".join(c for c in map(chr, range(0x300, 0x3100)) if unicodedata.category(c)[0] == "M")
_LETTER = rf"(?:[^\W\d_]|[{_MARKS}])"
_NAME = rf"[^\W\d_a-zа-яα-ω](?:['’-]?{_LETTER})+"
_GIVEN, _UNCASED = _any_of(GIVEN_NAMES.values()), _any_of(UNCASED_NAMES.values())
_WORD = rf"[^\W\d_a-zа-яα-ω](?:['’]?{_LETTER})+(?:-{_NAME})?"
_FIRST = rf"(?:{_GIVEN})(?:-{_NAME})? (?:(?:{_GIVEN}|[^\W\d_a-zа-яα-ω]\.) )?"
PATTERNS: dict[str, str] = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "key": r"\bAKIA[0-9A-Z]{16}\b|\b(?:gh[pousr]_|sk-)\w{20,}",
    "secret": r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret>[^\s\"',;]{6,})",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"\+\(?\d(?:\)?[ ./\u00a0\u2010-\u2013-]?\(?\d){6,14}|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"\b(?![a-zа-я\d])(?:(?:(?:{'|'.join(TITLES.split())})\.? (?:{_FIRST})?|{_FIRST}){_NAME}"
              rf"|(?:{_UNCASED})(?: (?:{_UNCASED}))+(?!{_LETTER}))|\bг-(?:н|жа)\.? (?:{_FIRST})?{_NAME}",
}
#: Cheap tests that a text must pass before a kind's pattern is tried.
HINTS: dict[str, Callable[[str], object]] = {
    "email": lambda t: "@" in t,
    "key": re.compile("AKIA|gh._|sk-").search,
    "secret": re.compile(r"(?i)passw|secret|token|api.?key").search,
    "ip": re.compile(r"\d\.\d").search,
    "iban": re.compile(r"[A-Z]{2}\d\d").search,
    "person": lambda t: True,
}
COMPILED = {kind: re.compile(p) for kind, p in PATTERNS.items()}
#: Kinds made of digit groups, which look alike where they follow each other.
NUMBERS = ("phone", "card", "national_id")
#: Seven digits or more with at most a separator and brackets between them, and a group of such digits.
DIGIT_RUN = re.compile(r"[+(]*\d(?:\)?[ ./\u00a0\u2010-\u2013-]?[+(]*\d){6,}")
DIGIT_GROUP = re.compile(r"[+(]*(\d+)")
MOST_DIGITS = 19
#: Digits of a whole phone number by the first digit of its country code, where all countries of that digit agree.
PHONE_DIGITS = {"1": 11, "7": 11}
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


#: Capitalised words in a row, and what follows a person's name.
CAPITALISED = re.compile(rf"(?<!\w){_WORD}(?: (?:[^\W\d_a-zа-яα-ω]\.|{_WORD}))*(?: {_WORD})(?!{_LETTER})")
PERSON_BEFORE = re.compile(rf"(?: (?:{'|'.join(AFTER_PEOPLE.split())})\b|, (?:aged )?\d\d?,| \((?:born|aged|age|b\.) ?\d)")
#: Capitalised words that begin sentences and lines, and are no given names.
NO_FIRST_NAMES = set("""A After All An And As At Before Both But By Each Even Every For From He Her Here His How However I If In It Its Many Most My No
    Now On One Only Or Our She Since So Some That The Their Then There These They This Those To Today Two We What When Where While Who Why With You
    Your New North South East West Great Saint San United""".split())


def _mixed(values: list[int], sizes: list[int], key: bytes, back: bool = False) -> list[int]:
    """A keyed one-to-one map of lists whose items are below ``sizes``, or the way back.

    Each half is shifted in turn by amounts that a keyed hash draws from the other.
    """
    values, half = list(values), len(values) // 2
    for turn in reversed(range(6)) if back else range(6):
        own, other = (slice(0, half), slice(half, None)) if turn % 2 else (slice(half, None), slice(0, half))
        seed = bytes([turn]) + repr((values[other], sizes)).encode()
        stream = b""
        while len(stream) < 4 * len(values[own]):
            stream += hmac.digest(key, seed + len(stream).to_bytes(4, "little"), "sha512")
        values[own] = [(v + (-1 if back else 1) * int.from_bytes(stream[4 * i:4 * i + 4], "little")) % n
                       for i, (v, n) in enumerate(zip(values[own], sizes[own]))]
    return values


def permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Another list whose items are below ``sizes``: the next one in a keyed order of all such lists.

    The order is a single circle, so no two lists get the same one, and none gets itself
    unless it is the only one.
    """
    mixed = _mixed(values, sizes, key)
    for i, n in enumerate(sizes):  # add one, with a carry
        mixed[i] = (mixed[i] + 1) % n
        if mixed[i]:
            break
    return _mixed(mixed, sizes, key, back=True)


@cache
def script_letters(c: str) -> str:
    """The lower-case or uncased letters near ``c`` in Unicode that are of its script and kind."""
    def kind(x: str) -> tuple[str, str]:
        return unicodedata.category(x), unicodedata.name(x, "").split(" ")[0].split("-")[0]

    near = map(chr, range(ord(c) & ~127, (ord(c) | 127) + 1))
    return "".join(x for x in near if x.isalpha() and kind(x) == kind(c) and x.upper().lower() == x.lower() == x and len(x.upper()) == 1
                   and not any(x in a for a in ALPHABETS))


def permute_text(text: str, key: bytes, alphabets: list[str] = ALPHABETS) -> str:
    """Permute the characters of ``text`` that an alphabet has, and letters of other scripts; case and all others stay."""
    places, values, letters = [], [], []
    for i, c in enumerate(text):
        low = c.lower()
        if len(low) > 1:
            continue
        alphabet = next((a for a in alphabets if low in a), "") or (script_letters(low) if ord(low) > 127 else "")
        if low in alphabet and alphabet:
            places.append(i)
            values.append(alphabet.index(low))
            letters.append(alphabet)
    out = list(text)
    for i, v, alphabet in zip(places, permute(values, [len(a) for a in letters], key), letters):
        out[i] = alphabet[v].upper() if text[i].isupper() else alphabet[v]
    return "".join(out)


def _luhn(digits: list[int]) -> int:
    """What a card number's checksum leaves when divided by 10; 0 if it is valid."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str:
    """Another card number of the same issuer digit and the same validity."""
    digits = [int(c) for c in text if c.isdigit()]
    found = [digits[0], *permute(digits[1:-1], [10] * (len(digits) - 2), key)]
    found.append((_luhn(digits) - _luhn([*found, 0])) % 10)
    new = iter(found)
    return re.sub(r"\d", lambda _: str(next(new)), text)


def _person(text: str, key: bytes) -> str:
    """Title stays, a given name becomes one of the same gender and script, other names are permuted."""
    return " ".join(word if word.rstrip(".") in TITLES.split() else name_surrogate(word, key) for word in text.split(" "))


@cache
def _name_after(key: bytes) -> dict[str, str]:
    """For each listed name the next one of its row, in an order that depends on the key."""
    after: dict[str, str] = {}
    for group, names in (GIVEN_NAMES | UNCASED_NAMES).items():
        order = sorted(set(names.split()) - after.keys(), key=lambda n: hmac.digest(key, f"{group} {n}".encode(), "sha256"))
        after |= zip(order, [*order[1:], order[0]])
    return after


@lru_cache(100_000)
def name_surrogate(word: str, key: bytes) -> str:
    """The name that stands for ``word`` everywhere; listed names and others never get the same one."""
    listed = _name_after(key)
    if word in listed:
        return listed[word]
    new = permute_text(word, key)
    while new in listed:  # the circle leads on to names that are not listed, at the latest to this one
        new = permute_text(new, key)
    if new != word:
        return new
    return permute_text("".join("x" if c.isalnum() else c for c in word), hmac.digest(key, word.encode(), "sha256"))


def _ip(text: str, key: bytes) -> str:
    return ".".join(map(str, permute([int(x) for x in text.split(".")], [256] * 4, key)))


def _email(text: str, key: bytes) -> str:
    name, _, top = text.rpartition(".")
    return f"{permute_text(name, key)}.{top}"


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+(?:[17]|\d{1,3}(?=\D)|\d\d)|", text)[0]
    return country + permute_text(text[len(country):], key)


def _secret(text: str, key: bytes) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return permute_text(text, key, [HEX])
    return permute_text(text, key)


MAKERS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "key": lambda t, k: t[:4] + permute_text(t[4:], k), "secret": _secret, "ip": _ip, "phone": _phone,
    "iban": lambda t, k: t[:2] + permute_text(t[2:], k), "card": _card, "national_id": permute_text, "person": _person,
}


def _gaps(found: list[tuple[int, int, str]], size: int) -> list[tuple[int, int]]:
    """The stretches of a text of this size that no entity covers."""
    ends = [0, *(x for a, b, _ in sorted(found) for x in (a, b)), size]
    return [(a, b) for a, b in zip(ends[::2], ends[1::2]) if a < b]


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the IBAN that starts here ends by its country's length, if a word ends there too."""
    places = [i for i in range(start, end) if text[i] != " "][:IBAN_LENGTHS.get(text[start:start + 2])]
    return end if text[places[-1] + 1:places[-1] + 2].isalnum() else places[-1] + 1


def _matches(kind: str, text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Entities of one kind in a stretch of ``text``."""
    while m := COMPILED[kind].search(text, start, end):
        first, start = m.span("secret" if kind == "secret" else 0)
        if kind == "iban":
            start = _iban_end(text, first, start)
        yield first, start, kind


def _is_person(text: str, start: int, end: int, listed: bool = True) -> bool:
    """Whether capitalised words are a person and not a place, a group or the start of a sentence.

    Behind a title they always are.  Without a ``listed`` given name, no word may also stand in small letters in the text.
    """
    first, *_, last = text[start:end].split(" ")
    if first.rstrip(".") in TITLES.split():
        return True
    if last in NOT_PEOPLE.split() or first in NO_FIRST_NAMES or first == last:
        return False
    return listed or not any(re.search(rf"(?<!\w){re.escape(w.lower())}(?!\w)", text) for w in (first, last))


def _people_by_context(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Two capitalised words, or three, next to words that go with people."""
    for m in CAPITALISED.finditer(text, start, end):
        words = m[0].split(" ")
        before = text[max(0, m.start() - 20):m.start()].rstrip(", ").rpartition(" ")[2]
        if words[0].lower() in BEFORE_PEOPLE.split() and len(words) > 2:
            before = words.pop(0).lower()
        if before not in BEFORE_PEOPLE.split() or len(words) > 3:
            if not PERSON_BEFORE.match(text, m.end()):
                continue
            words = words[-3 if words[-2][-1] == "." else -2:]
        first = m.end() - len(" ".join(words))
        if words[0][0].isupper() and len(words) > 1 and _is_person(text, first, m.end(), listed=False):
            yield first, m.end()


def _number_kind(text: str, start: int, end: int, digits: str) -> str | None:
    """What kind of number the groups from ``start`` to ``end`` are, if any."""
    joined = text[end:end + 1] == "-" or text[end:end + 1].isalnum()
    for kind in NUMBERS:
        if (not joined or text[start] in "+(") and COMPILED[kind].fullmatch(text, start, end):
            if text[start] != "+" or len(digits) <= PHONE_DIGITS.get(digits[0], MOST_DIGITS):
                return kind
    return None


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Phone, card and identity numbers in a run of digit groups.

    Numbers in a row can be cut in several ways.  The cut that leaves the fewest digits
    uncovered is taken, and among equal ones that with the most numbers of a known form:
    cards with a valid checksum, phone numbers as long as their country has them.
    """
    groups = [(m.start(), m.start(1), m.end()) for m in DIGIT_GROUP.finditer(text, start, end)]
    best: list[tuple[int, int]] = [(0, 0)] * (len(groups) + 1)  # digits covered and numbers of known form from each group on
    chosen: list[tuple[int, tuple[int, int, str] | None]] = [(i + 1, None) for i in range(len(groups))]
    for i in reversed(range(len(groups))):
        best[i], digits = best[i + 1], ""
        for j in range(i, len(groups)):
            digits += text[groups[j][1]:groups[j][2]]
            if len(digits) > MOST_DIGITS:
                break
            if len(digits) < 7:
                continue
            for first in sorted({*range(groups[i][0], groups[i][1] + 1)}):
                if kind := _number_kind(text, first, groups[j][2], digits):
                    regular = _luhn([int(c) for c in digits]) == 0 if kind == "card" else \
                        text[first] != "+" or len(digits) == PHONE_DIGITS.get(digits[0])
                    score = (best[j + 1][0] + len(digits), best[j + 1][1] + regular)
                    if score > best[i]:
                        best[i], chosen[i] = score, (j + 1, (first, groups[j][2], kind))
                    break
    at = 0
    while at < len(groups):
        at, number = chosen[at]
        if number:
            yield number


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all entities.

    Each kind is searched where the kinds before it found nothing, so an entity next to
    another one is found as if it stood alone.
    """
    found: list[tuple[int, int, str]] = []
    for kind in COMPILED:
        if kind == NUMBERS[0]:
            found += [number for a, b in _gaps(found, len(text)) for run in DIGIT_RUN.finditer(text, a, b) for number in _numbers(text, *run.span())]
        elif kind not in NUMBERS and HINTS[kind](text):
            found += [entity for a, b in _gaps(found, len(text)) for entity in _matches(kind, text, a, b)
                      if kind != "person" or _is_person(text, *entity[:2])]
    found += [(*person, "person") for a, b in _gaps(found, len(text)) for person in _people_by_context(text, a, b)]
    names = {w for a, b, kind in found if kind == "person" for w in text[a:b].split(" ")[1:] if w[-1] != "." and w not in TITLES.split()}
    if names:  # the surname alone is the same person
        surnames = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names)))})(?!{_LETTER}|\w)")
        found += [(*m.span(), "person") for a, b in _gaps(found, len(text)) for m in surnames.finditer(text, a, b)]
    return sorted(found)


def surrogate(kind: str, original: str, key: bytes) -> str:
    """What stands for an entity in all texts.

    Where nothing in it can be permuted, its characters are replaced by drawn ones.
    """
    own = hmac.digest(key, kind.encode(), "sha256")
    new = MAKERS[kind](original, own)
    if new == original:
        return permute_text("".join("x" if not c.isspace() else c for c in original), hmac.digest(own, original.encode(), "sha256"))
    return new


def replace_entities(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and the kind, start and length of each surrogate in it.

    Every original is replaced, so a surrogate that happens to be another entity of the text is not confused with it.
    """
    parts, spans, at, length = [], [], 0, 0
    for start, end, kind in find_entities(text):
        parts += [text[at:start], surrogate(kind, text[start:end], key)]
        length += start - at
        spans.append({"kind": kind, "start": length, "length": len(parts[-1])})
        length += len(parts[-1])
        at = end
    return "".join([*parts, text[at:]]), spans


#: Documents whose texts are Python strings at a time.
SLICE_ROWS = 250
ENTITIES_SQL = "array<struct<kind: string, start: int, length: int>>"


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their places in the new column ``entities``.

    Null texts stay null and have no entities.  All other columns and rows are kept.
    """
    kept = [c for c in docs.columns if c != "entities"]
    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(f"entities {ENTITIES_SQL}")])
    places = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, whole.num_rows, SLICE_ROWS)):
            found = [(None, []) if t is None else replace_entities(t, key.encode()) for t in batch.column("text").to_pylist()]
            columns = {name: batch.column(name) for name in kept}
            columns["text"] = pa.array([t for t, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array([s for _, s in found], places)], names=[*kept, "entities"])

    return docs.select(*kept).mapInArrow(run, schema)


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "change this key") -> DataFrame:
    """Every row of ``documents`` with surrogates for personal data and secrets."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, key).select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")
