"""Classify declared licenses.

The label is a coarse hint for corpus users, not a legal compliance check: no file is dropped based
on it, copyleft is labeled `no_license`, and the substring rule also matches words like "Limited".
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, forall, lit, lower, size, when

from ironquarry.functions.text import is_absent, strip

PERMISSIVE = "permissive"
NO_LICENSE = "no_license"


def parse_license_keys(text: str) -> tuple[str, ...]:
    """Parse comma- or newline-separated license names into normalized keys."""
    names = (name.strip().lower() for name in text.replace("\n", ",").split(","))
    return tuple(name for name in names if name)


def license_key(name: Column) -> Column:
    """Normalize a license name to a trimmed, lowercase lookup key. Null becomes ''."""
    return coalesce(lower(strip(name)), lit(""))


@dataclass(frozen=True)
class LicensePolicy:
    """Exact, substring and prefix match rules that identify permissive licenses.

    `keys` has no default because the corpus owner must decide which licenses to accept.
    """

    keys: tuple[str, ...]
    substrings: tuple[str, ...] = ("mit", "apache")
    prefixes: tuple[str, ...] = ("bsd",)

    def matched_by(self, key: Column) -> Column:
        """Return the first rule matching a license key: absent, key, substring, prefix or none."""
        rule = when(key == "", "absent").when(key.isin(*self.keys), "key")
        for substring in self.substrings:
            rule = rule.when(key.contains(substring), "substring")
        for prefix in self.prefixes:
            rule = rule.when(key.startswith(prefix), "prefix")
        return rule.otherwise("none")

    def permits(self, name: Column) -> Column:
        """Return whether a raw license name is permissive. Never null."""
        return ~self.matched_by(license_key(name)).isin("absent", "none")

    def permits_all(self, names: Column) -> Column:
        """Return whether an array is non-empty and has only permissive licenses. Never null."""
        all_permissive = forall(names, lambda name: self.permits(name))
        return coalesce((size(names) > 0) & all_permissive, lit(False))


def classify_license(name: Column, policy: LicensePolicy) -> Column:
    """Classify a license name as `permissive` or `no_license`."""
    return when(policy.permits(name), PERMISSIVE).otherwise(NO_LICENSE)


def wrap_license_array(name: Column) -> Column:
    """Wrap the untrimmed name in a single-element array. Null and '' produce an empty array."""
    return when(is_absent(name), array()).otherwise(array(name))
