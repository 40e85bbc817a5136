"""Load site configs from a JSON file, so that a redesign or a new retailer needs no code changes.

The file holds a list of configs. A config named after an existing site overrides that site; any other adds a retailer:

    [{"name": "Hyperpure",
      "versions": [{"number": 1, "valid_to": "2025-02-01"},
                   {"number": 2, "valid_from": "2024-12-15", "renamed": {"old-class": "new-class"}}]},
     {"name": "CornerShop",
      "card": {"tag": "li", "has_class": "product"},
      "fields": {"title": {"tag": "h2", "text": "shown"}, "price": {"has_class": "price"}, "offer": {"tag": "em"}},
      "required": ["title", "price"], "defaults": {"offer": "N/A"}, "card_limit": 10, "max_attempts": 2}]

A selector accepts the keys of ``Selector``. A field is a selector plus the optional ``text`` and ``take`` keys of
``Field`` and ``read``, the attribute to extract. A version has a ``number``, a validity period in UTC, and overrides
for the site's base markup: ``renamed`` classes, the ``card``, individual ``fields``, the ``menu`` (with its own
``card`` and ``fields``), or a market's ``section`` and ``toggle``. A new retailer gets one column per field, such as
``CornerShop_Title``, unless ``columns`` maps headers to fields.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pricecrate.layout import ARCHIVE_COLUMNS, MASTER, MASTER_KEY, column_names
from pricecrate.markup import DetailSpec, Field, RecordSpec, Selector
from pricecrate.sites import SITES, MarkupVersion, Site

_RULE_KEYS = ("required", "defaults", "card_limit", "max_attempts", "drop_hidden")
_FIELD_OPTIONS = {"text": ("raw", "shown", "tag"), "take": ("first", "all", "flag")}


def load_sites(path: str, base_sites: Sequence[Site] = SITES) -> list[Site]:
    """Return ``base_sites`` with the overrides and new retailers defined in a local JSON file."""
    return parse_site_configs(
        json.loads(Path(path).read_text(encoding="utf-8")), base_sites
    )


def parse_site_configs(
    configs: Iterable[Mapping], base_sites: Sequence[Site] = SITES
) -> list[Site]:
    """Return ``base_sites`` merged with deserialized site configs. Raise ``ValueError`` if a config is invalid."""
    sites = {site.name: site for site in base_sites}
    for config in configs:
        name = config.get("name")
        if name in sites:
            _validate_keys(config, ["name"], [*_RULE_KEYS, "versions"])
        else:
            sites[name] = _build_retailer(config, sites.values())
        site = replace(
            sites[name], **{rule: config[rule] for rule in _RULE_KEYS if rule in config}
        )
        unknown = {*site.required, *site.defaults} - {
            *getattr(site.results, "fields", ()),
            *site.columns.values(),
        }
        if unknown:
            raise ValueError(f"{name} has no field {', '.join(sorted(unknown))}")
        versions = [
            _parse_markup_version(site, version)
            for version in config.get("versions", ())
        ]
        sites[name] = replace(site, versions=versions or site.versions)
    return list(sites.values())


def utc_moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _build_retailer(config: Mapping, sites: Iterable[Site]) -> Site:
    _validate_keys(
        config, ["name", "card", "fields"], [*_RULE_KEYS, "columns", "versions"]
    )
    name = config["name"]
    fields = {field: _parse_field(rule) for field, rule in config["fields"].items()}
    columns = config.get("columns") or {
        f"{name}_{field.title()}": field for field in fields
    }
    if not all(
        field in fields and fields[field].take == "first" for field in columns.values()
    ):
        raise ValueError(
            f"every column of {name} must show one of its fields that takes the first match"
        )

    reserved = [
        MASTER,
        *ARCHIVE_COLUMNS,
        *MASTER_KEY,
        *(raw_name for site in sites for raw_name in (site.name, *site.columns)),
    ]
    new_names = column_names([name, *columns])
    for new_name in new_names:
        if (
            not re.fullmatch(r"[a-z]\w*", new_name, re.ASCII)
            or new_name in column_names(reserved)
            or new_names.count(new_name) > 1
        ):
            raise ValueError(f"{new_name!r} can't name a new table or column")
    rank = max((site.rank for site in sites), default=-1) + 1
    return Site(
        name, rank, RecordSpec(_parse_selector(config["card"]), fields), columns
    )


def _parse_markup_version(site: Site, config: Mapping) -> MarkupVersion:
    selector_keys = (
        ["card", "fields", *["menu"] * bool(site.menu)]
        if site.is_retailer
        else DetailSpec._fields
    )
    _validate_keys(
        config, ["number"], ["valid_from", "valid_to", "renamed", *selector_keys]
    )
    _validate_keys(config.get("menu", {}), [], ["card", "fields"])
    base = site.renamed(config.get("renamed", {}))
    period = (
        utc_moment(config[bound]) if config.get(bound) else None
        for bound in ("valid_from", "valid_to")
    )
    menu_items = base.menu and _apply_spec_overrides(
        base.menu.items, config.get("menu", {})
    )
    return MarkupVersion(
        config["number"],
        _apply_spec_overrides(base.results, config),
        menu_items,
        *period,
    )


def _apply_spec_overrides[Changed: (RecordSpec, DetailSpec)](
    spec: Changed, overrides: Mapping
) -> Changed:
    if isinstance(spec, DetailSpec):
        return spec._replace(
            **{
                key: _parse_selector(overrides[key])
                for key in spec._fields
                if key in overrides
            }
        )
    fields = {
        name: _parse_field(rule, spec.fields.get(name, Field()))
        for name, rule in overrides.get("fields", {}).items()
    }
    card_selector = (
        _parse_selector(overrides["card"]) if "card" in overrides else spec.selector
    )
    return spec._replace(selector=card_selector, fields={**spec.fields, **fields})


def _parse_field(rule: Mapping, base_field: Field = Field()) -> Field:
    options = {option: rule[option] for option in _FIELD_OPTIONS if option in rule}
    if any(choice not in _FIELD_OPTIONS[option] for option, choice in options.items()):
        raise ValueError(f"the options of {rule} aren't among {_FIELD_OPTIONS}")
    conditions = {
        key: value
        for key, value in rule.items()
        if key not in (*_FIELD_OPTIONS, "read")
    }
    selector = _parse_selector(conditions) if conditions else None
    return base_field._replace(selector=selector, attribute=rule.get("read"), **options)


def _parse_selector(conditions: Mapping) -> Selector:
    _validate_keys(conditions, [], Selector._fields)
    return Selector(**conditions)._replace(
        inside=_parse_selector(conditions["inside"]) if "inside" in conditions else None
    )


def _validate_keys(
    config: Mapping, required: Sequence[str], optional: Sequence[str]
) -> None:
    errors = [f"{key} is missing" for key in required if key not in config]
    errors += [
        f"{key} is unknown" for key in config if key not in (*required, *optional)
    ]
    if errors:
        raise ValueError(f"{' and '.join(errors)} in {config}")
