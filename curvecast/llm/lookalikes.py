"""Column expressions that generate surrogate values with the same kind, script, gender and format as the originals."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvecast.llm.entities import NAME_KINDS, NUMBER_KINDS
from curvecast.llm.name_lists import GIVEN_NAMES

# Consonants and vowels used to generate synthetic words, by script.
_LETTERS = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
# Gendered surname suffixes, longest first. Surrogate surnames preserve them.
_GENDERED_ENDING = "(ская|ский|ова|ева|ина|ов|ев|ин|ος|ης|ας|ου|η|α)$"
# Suffixes for synthetic given names, by script and gender.
_GIVEN_NAME_ENDINGS = {
    "latin": {"female": "a", "male": "o", "either": "i"},
    "cyrillic": {"female": "а", "male": "ий", "either": "я"},
    "greek": {"female": "α", "male": "ος", "either": "ι"},
}


def _seeded_randint(
    seed: Column, index: Column | int, upper_bound: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(upper_bound)).cast("int")


def _choose_letter(letters: Column, seed: Column, index: Column) -> Column:
    return letters.substr(_seeded_randint(seed, index, F.length(letters)) + 1, F.lit(1))


def _split_characters(text: Column) -> Column:
    return F.split(text, "")


def _detect_script(text: Column) -> Column:
    is_cyrillic = text.rlike(r"\p{IsCyrillic}")
    is_greek = text.rlike(r"\p{IsGreek}")
    return F.when(is_cyrillic, "cyrillic").when(is_greek, "greek").otherwise("latin")


def _get_letters(script: Column, is_vowel: Column) -> Column:
    by_script = F.create_map(
        *(
            F.lit(entry)
            for name, letter_sets in _LETTERS.items()
            for entry in (name, list(letter_sets))
        )
    )
    return by_script[script][is_vowel.cast("int")]


def _match_case(character: Column, model: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _randomise_characters(value: Column, seed: Column) -> Column:
    """Randomise digits and letters, preserving script, case and vowel/consonant class. Hex values remain valid hex."""

    def get_similar_letters(character: Column) -> Column:
        return _get_letters(
            _detect_script(character),
            F.lower(character).rlike("[aeiouà-æè-ïò-öù-üаеёиоуыэюяαεηιουωά-ίό-ώ]"),
        )

    def randomise_with(get_alphabet: Callable[[Column], Column]) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            letter = _match_case(
                _choose_letter(get_alphabet(character), seed, index), character
            )
            digit = _seeded_randint(seed, index, 10).cast("string")
            return (
                F.when(character.rlike(r"\d"), digit)
                .when(character.rlike(r"\p{L}"), letter)
                .otherwise(character)
            )

        return F.array_join(
            F.transform(_split_characters(value), replace_character), ""
        )

    is_hexadecimal = value.rlike(
        r"^(?:\p{XDigit}{8,}+\P{L}*+|\p{XDigit}*+:[\p{XDigit}:]++)$"
    )
    return F.when(is_hexadecimal, randomise_with(lambda _: F.lit("abcdef"))).otherwise(
        randomise_with(get_similar_letters)
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_digits(count: Column, seed: Column) -> Column:
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), count), lambda index: _seeded_randint(seed, index, 10)
        ),
        "",
    )


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number that preserves the first digit (the card network) and the Luhn check result."""
    payload = F.concat(
        F.left(value, F.lit(1)), _generate_digits(F.length(value) - 2, seed)
    )
    return F.concat(
        payload,
        F.pmod(_luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)),
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits from a country code and account number."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_number(value: Column, seed: Column) -> Column:
    """Generate a number that keeps a leading 0 or else starts with 2-8, valid for phone and social security numbers."""
    first_digit = F.when(value.startswith("0"), 0).otherwise(
        2 + _seeded_randint(seed, 0, 7)
    )
    return F.concat(first_digit, _generate_digits(F.length(value) - 1, seed))


def _generate_ipv4_address(value: Column, seed: Column, expansion: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``expansion`` is positive."""

    def generate_octet(original: Column, index: Column) -> Column:
        num_digits = F.when(expansion > 0, 0).otherwise(F.length(original))
        return F.lit([0, 1, 10, 100])[num_digits] + _seeded_randint(
            seed, index, F.lit([256, 9, 90, 155])[num_digits]
        )

    octets = F.concat(F.split(value, r"\."), F.array_repeat(F.lit("0"), expansion - 1))
    return F.array_join(F.transform(octets, generate_octet), ".")


def _generate_stem(value: Column, seed: Column, expansion: Column) -> Column:
    indices = F.sequence(F.lit(0), 4 + 2 * expansion + 2 * _seeded_randint(seed, -1, 2))
    letters = F.transform(
        indices,
        lambda index: _choose_letter(
            _get_letters(_detect_script(value), index % 2 == 1), seed, index
        ),
    )
    return F.array_join(letters, "")


def _generate_given_name(
    value: Column, gender: Column, seed: Column, expansion: Column
) -> Column:
    """Pick a listed given name of the same script and gender.

    If none is listed or ``expansion`` is positive, generate a synthetic name with a matching suffix.
    """

    def lookup(table: dict[tuple[str, str], str]) -> Column:
        entries = ",".join(
            f"{' '.join(key)}:{entry.lower()}" for key, entry in table.items()
        )
        return F.try_element_at(
            F.str_to_map(F.lit(entries)),
            F.concat_ws(" ", _detect_script(value), gender),
        )

    suffixes = {
        (script, key): suffix
        for script, by_gender in _GIVEN_NAME_ENDINGS.items()
        for key, suffix in by_gender.items()
    }
    names = F.split(lookup(GIVEN_NAMES), " ")
    synthetic_name = F.concat(
        _generate_stem(value, seed, F.greatest(expansion - 1, F.lit(0))),
        lookup(suffixes),
    )
    return F.coalesce(
        F.when(
            expansion == 0, F.get(names, _seeded_randint(seed, 0, F.array_size(names)))
        ),
        synthetic_name,
    )


def _generate_family_name(value: Column, seed: Column, expansion: Column) -> Column:
    return F.concat(
        _generate_stem(value, seed, expansion),
        F.regexp_extract(value, _GENDERED_ENDING, 1),
    )


def generate_surrogate(
    kind: Column, value: Column, gender: Column, seed: Column, expansion: Column
) -> Column:
    """Generate a surrogate resembling ``value``, deterministic for a given ``seed``.

    Each increment of ``expansion`` enlarges the output space by allowing longer values.
    """
    padded = F.concat(value, F.repeat(F.lit("1"), expansion))
    randomised = _randomise_characters(padded, seed)
    return (
        F.when(kind == "given", _generate_given_name(value, gender, seed, expansion))
        .when(kind == "family", _generate_family_name(value, seed, expansion))
        .when(kind == "ip", _generate_ipv4_address(value, seed, expansion))
        .when(kind == "card", _generate_card_number(padded, seed))
        .when(
            kind == "iban",
            _build_iban(F.left(value, F.lit(2)), F.substr(randomised, F.lit(5))),
        )
        .when(kind.isin(*NUMBER_KINDS), _generate_number(padded, seed))
        .when(kind == "street", F.regexp_replace(randomised, "^0", "1"))
        .otherwise(randomised)
    )


def match_formatting(kind: Column, value: Column, model: Column) -> Column:
    """Format ``value`` with the separators and capitalisation of the original entity text ``model``."""
    separators = F.split(model, "[0-9A-Z]")
    interleaved = F.zip_with(
        separators,
        _split_characters(value),
        lambda sep, digit: F.concat_ws("", sep, digit),
    )
    cased = F.array_join(
        F.zip_with(_split_characters(value), _split_characters(model), _match_case), ""
    )
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.array_join(interleaved, ""))
        .when(
            kind.isin(*NAME_KINDS),
            F.when(model == F.upper(model), F.upper(value)).otherwise(F.initcap(value)),
        )
        .when(kind == "mac", F.replace(cased, F.lit(":"), F.substring(model, 3, 1)))
        .otherwise(cased)
    )
