"""Column expressions that turn raw diagnosis codes into catalogue lookup keys.

The index is computed under one of two profiles, which differ only on a few edge inputs:

* ``default`` cuts the three-character key from the raw value, but gives every
  code starting with ``4373`` the key ``437`` as well; it drops a match on one of
  the five guarded V prefixes when the row is labelled exactly ``ICD10CM``.
* ``sql`` cuts all keys from the dot-free code, compares ``36234`` whole, and
  drops a whole row whose code starts with a guarded prefix when the label is
  ``ICD10CM`` or missing.

All keys are plain string expressions, so matching stays inside whole-stage
code generation and never needs a Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .catalog import GUARDED_PREFIXES, ICD10CM, SQL_GUARDED_PREFIXES

KEY_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Profile:
    """How raw codes become keys and which matches the vocabulary guard removes."""

    name: str
    key3_from_raw: bool
    # (child, parent): a code starting with child gets parent as its 3-character key.
    parent_prefixes: tuple[tuple[str, str], ...]
    # Prefixes that match only a code equal to them.
    exact_prefixes: tuple[str, ...]
    guard_prefixes: tuple[str, ...]
    # True: the guard removes single matches on a guarded prefix (null label kept).
    # False: it removes whole rows whose code starts with one (null label removed).
    guard_per_match: bool


DEFAULT = Profile(
    name="default",
    key3_from_raw=True,
    parent_prefixes=(("4373", "437"),),
    exact_prefixes=(),
    guard_prefixes=GUARDED_PREFIXES,
    guard_per_match=True,
)

SQL = Profile(
    name="sql",
    key3_from_raw=False,
    parent_prefixes=(),
    exact_prefixes=("36234",),
    guard_prefixes=SQL_GUARDED_PREFIXES,
    guard_per_match=False,
)

PROFILES = {p.name: p for p in (DEFAULT, SQL)}


def get_profile(profile: str | Profile) -> Profile:
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; use one of {sorted(PROFILES)}") from None


def strip_dots(raw: Column) -> Column:
    """The code with every full stop removed; nothing else changes."""
    return F.translate(raw, ".", "")


def _exact_length(key: Column, n: int) -> Column:
    # substring() of a short string returns it whole; such a key must not match a
    # prefix of another length.
    return F.when(F.length(key) == n, key)


def match_keys(raw: Column, profile: str | Profile = DEFAULT, code: Column | None = None) -> list[Column]:
    """The three lookup keys (lengths 3, 4, 5) of a raw code; a key is null if too short.

    ``code`` may pass the dot-free code already computed as a column.
    """
    prof = get_profile(profile)
    code = strip_dots(raw) if code is None else code
    k3 = F.substring(raw if prof.key3_from_raw else code, 1, 3)
    for child, parent in prof.parent_prefixes:
        k3 = F.when(code.startswith(child), F.lit(parent)).otherwise(k3)
    keys = {3: k3, 4: F.substring(code, 1, 4), 5: F.substring(code, 1, 5)}
    out = []
    for n in KEY_LENGTHS:
        key = _exact_length(keys[n], n)
        exact = [p for p in prof.exact_prefixes if len(p) == n]
        if exact:
            key = F.when(~key.isin(*exact) | (code == key), key)
        out.append(key)
    return out


def keys_array(raw: Column, profile: str | Profile = DEFAULT, code: Column | None = None) -> Column:
    return F.array(*match_keys(raw, profile, code))


def row_guard(raw: Column, vocabulary: Column, profile: str | Profile = DEFAULT,
              code: Column | None = None) -> Column:
    """True when a row survives a row-level guard (the ``sql`` profile); else always true."""
    prof = get_profile(profile)
    if prof.guard_per_match:
        return F.lit(True)
    code = strip_dots(raw) if code is None else code
    starts = None
    for p in prof.guard_prefixes:
        cond = code.startswith(p)
        starts = cond if starts is None else (starts | cond)
    # Three-valued, as SQL WHERE NOT (...): a null label or code drops a guarded row.
    return F.coalesce(~(starts & (vocabulary == F.lit(ICD10CM))), F.lit(False))


def match_guard(prefix: Column, vocabulary: Column, profile: str | Profile = DEFAULT) -> Column:
    """True when a single match survives a match-level guard (the ``default`` profile)."""
    prof = get_profile(profile)
    if not prof.guard_per_match:
        return F.lit(True)
    return ~(prefix.isin(*prof.guard_prefixes) & vocabulary.eqNullSafe(F.lit(ICD10CM)))


def canonical_prefix(raw: Column, prefixes_by_length: dict[int, list[str]]) -> Column:
    """The one catalogue prefix the default profile reports for a code, or null.

    A child prefix with a parent (``4373``) wins first; then the 3-, 4- and
    5-character keys in that order.
    """
    code = strip_dots(raw)
    _, k4, k5 = match_keys(raw, DEFAULT)
    k3_plain = _exact_length(F.substring(raw, 1, 3), 3)
    children = [F.when(code.startswith(child), F.lit(child)) for child, _ in DEFAULT.parent_prefixes]
    return F.coalesce(
        *children,
        F.when(k3_plain.isin(*prefixes_by_length.get(3, [])), k3_plain),
        F.when(k4.isin(*prefixes_by_length.get(4, [])), k4),
        F.when(k5.isin(*prefixes_by_length.get(5, [])), k5),
    )
