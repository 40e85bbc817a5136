"""Declarative configuration for the five price sites: selectors, validation rules and output columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricecrate.functions.cards import (
    extract_category,
    concat_offers,
    full_title,
    nth_match,
)
from pricecrate.functions.text import NOT_AVAILABLE
from pricecrate.markup import DetailSpec, Field, PageSpec, RecordSpec, Selector


@dataclass(frozen=True)
class Menu:
    """A pack-size menu. An item with no label or price either invalidates the menu or truncates it at that item."""

    items: RecordSpec
    on_broken: Literal["void", "truncate"]


@dataclass(frozen=True)
class MarkupVersion:
    """A site's selectors for pages captured in [``valid_from``, ``valid_to``). Either bound may be ``None``."""

    number: int
    results: RecordSpec | DetailSpec
    menu_items: RecordSpec | None = None
    valid_from: datetime | None = None
    valid_to: datetime | None = None

    def __post_init__(self):
        if any(
            bound and not bound.tzinfo for bound in (self.valid_from, self.valid_to)
        ):
            raise ValueError(f"the period of version {self.number} needs a time zone")
        if self.valid_from and self.valid_to and self.valid_from >= self.valid_to:
            raise ValueError(f"version {self.number} is never valid")

    def renamed(self, class_mapping: Mapping[str, str]) -> "MarkupVersion":
        """Return a copy with CSS classes renamed according to ``class_mapping`` (old name to new name)."""
        menu_items = self.menu_items and self.menu_items.renamed(class_mapping)
        return replace(
            self, results=self.results.renamed(class_mapping), menu_items=menu_items
        )


@dataclass(frozen=True)
class Site:
    """Site-specific parsing and output configuration.

    Attributes:
        rank: Sort order of the site's rows in the master table.
        results: Spec for the cards on a results page, or for the commodity rows of a wholesale market.
        columns: Maps sheet headers to value names. A value is a field of ``results``, a ``derived`` value,
            ``pack`` (one label from the ``packs`` field) or ``menu`` (the concatenated pack-size options).
        derived: Values computed from the fields of a card.
        aliases: Site-specific names for the ``list_price`` and ``offer`` values.
        required: Fields that must be present, or the card is dropped.
        defaults: Default strings for missing values.
        card_limit: Maximum cards read per search, applied before invalid cards are dropped; ``None`` reads all.
        max_attempts: Maximum attempts per search; later attempts are ignored.
        drop_hidden: Whether to drop cards that aren't displayed.
        menu: The pack-size menu, used only for cards whose ``has_menu`` value is true.
        versions: Versioned selectors that override those in ``results`` and ``menu`` and must define the same
            fields. Validity periods may overlap, e.g. during a redesign rollout. Each page is parsed entirely
            with the highest version that was valid at capture time and matches anything on the page.
    """

    name: str
    rank: int
    results: RecordSpec | DetailSpec
    columns: Mapping[str, str]
    derived: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    card_limit: int | None = None
    max_attempts: int = 1
    drop_hidden: bool = False
    menu: Menu | None = None
    versions: Sequence[MarkupVersion] = ()

    def __post_init__(self):
        def get_schema(spec: RecordSpec | DetailSpec | None) -> object:
            return type(spec), {
                name: field_spec.take
                for name, field_spec in getattr(spec, "fields", {}).items()
            }

        if len({version.number for version in self.versions}) < len(self.versions):
            raise ValueError(f"two markup versions of {self.name} have the same number")
        expected_schemas = get_schema(self.results), get_schema(
            self.menu and self.menu.items
        )
        for version in self.versions:
            if (
                get_schema(version.results),
                get_schema(version.menu_items),
            ) != expected_schemas:
                raise ValueError(
                    f"version {version.number} doesn't have the fields of {self.name}"
                )

    @property
    def markups(self) -> Sequence[MarkupVersion]:
        """The configured ``versions``, defaulting to the base selectors as an always-valid version 1."""
        return self.versions or [
            MarkupVersion(1, self.results, self.menu and self.menu.items)
        ]

    @property
    def is_retailer(self) -> bool:
        """Whether the site is a retailer, searched by term, rather than a market that lists all commodities."""
        return isinstance(self.results, RecordSpec)

    def value(self, card: Column, name: str) -> Column:
        """Return the card's value for ``name``, or null if it is missing or the site doesn't define it."""
        name = self.aliases.get(name, name)
        if name in self.derived:
            return self.derived[name](card)
        return card[name] if name in self.results.fields else F.lit(None).cast("string")

    def keeps(self, card: Column) -> Column:
        """Return whether a card is valid and produces price rows. Empty elements still count as present."""
        is_valid = ~(card["hidden"] & self.drop_hidden)
        for name in self.required:
            is_valid &= self.value(card, name).isNotNull()
        return is_valid

    def column_of(self, name: str) -> str | None:
        """Return the master table column that stores the value ``name``, or ``None`` if the site has none."""
        name = self.aliases.get(name, name)
        return next(
            (header.lower() for header, value in self.columns.items() if value == name),
            None,
        )

    def renamed(self, class_mapping: Mapping[str, str]) -> "Site":
        """Return a copy with ``class_mapping`` (old CSS class to new) applied to all selectors."""
        menu = self.menu and replace(
            self.menu, items=self.menu.items.renamed(class_mapping)
        )
        versions = tuple(version.renamed(class_mapping) for version in self.versions)
        return replace(
            self,
            results=self.results.renamed(class_mapping),
            menu=menu,
            versions=versions,
        )

    def redesigned(
        self,
        class_mapping: Mapping[str, str],
        valid_from: datetime | None = None,
        valid_to: datetime | None = None,
    ) -> "Site":
        """Return a copy with a new version that applies ``class_mapping`` to the latest. Earlier versions stay valid."""
        latest = max(self.markups, key=lambda version: version.number)
        new_version = replace(
            latest.renamed(class_mapping),
            number=latest.number + 1,
            valid_from=valid_from,
            valid_to=valid_to,
        )
        return replace(self, versions=(*self.markups, new_version))


# Site definitions: the CSS classes and styles used on each site's pages, and its sheet headers.

AGMARKNET = Site(
    name="Agmarknet",
    rank=0,
    results=DetailSpec(
        section=Selector("table", attribute="title", value="Vegetables"),
        toggle=Selector("input", attribute="type", value="image"),
    ),
    columns={
        "Agmarknet_Commodity": "commodity",
        "Agmarknet_Variety": "variety",
        "Agmarknet_MAX": "max_price",
        "Agmarknet_MIN": "min_price",
        "Agmarknet_Modal": "modal_price",
    },
    max_attempts=3,
)

BIGBASKET = Site(
    name="BigBasket",
    rank=1,
    results=RecordSpec(
        Selector("div", "SKUDeck___StyledDiv-sc-1e5d9gk-0"),
        {
            "brand": Field(
                Selector("span", "BrandName___StyledLabel2-sc-hssfrl-1"), "shown"
            ),
            "name": Field(Selector("h3", "block"), "shown"),
            "price": Field(
                Selector("span", "Pricing___StyledLabel-sc-pldi2d-1"), "shown"
            ),
            "original_price": Field(
                Selector("span", "Pricing___StyledLabel2-sc-pldi2d-2"), "shown"
            ),
            "discount": Field(
                Selector("span", "Tags___StyledLabel2-sc-aeruf4-1"), "shown"
            ),
            "packs": Field(
                Selector("span", "PackChanger___StyledLabel-sc-newjpv-1"),
                "shown",
                take="all",
            ),
        },
    ),
    menu=Menu(
        RecordSpec(
            Selector(
                "div",
                "PackChanger___StyledDiv-sc-newjpv-4",
                inside=Selector(
                    "li", inside=Selector("ul", attribute="role", value="listbox")
                ),
            ),
            {
                "label": Field(Selector("div", "w-3/4"), "shown"),
                "price": Field(
                    Selector("span", "PackChanger___StyledLabel4-sc-newjpv-6"), "shown"
                ),
            },
        ),
        on_broken="void",
    ),
    columns={
        "BigBasket_Title": "title",
        "BigBasket_Price": "price",
        "BigBasket_Original_Price": "original_price",
        "BigBasket_Discount": "discount",
        "BigBasket_Pack_Size": "pack",
        "BigBasket_Dropdown_Prices": "menu",
    },
    derived={
        "title": lambda card: full_title(card["brand"], card["name"]),
        "has_menu": lambda card: F.size(card["packs"]) > 0,
    },
    aliases={"list_price": "original_price", "offer": "discount"},
    required=("brand", "name", "price", "original_price", "discount"),
    defaults={"pack": NOT_AVAILABLE, "menu": NOT_AVAILABLE},
    card_limit=4,
)

DMART = Site(
    name="DMart",
    rank=2,
    results=RecordSpec(
        Selector("div", "vertical-card_card-vertical__Q8seS"),
        {
            "title": Field(Selector("div", "vertical-card_title__pMGg9")),
            "mrp": Field(
                Selector(
                    "span", attribute="style", value="text-decoration: line-through;"
                )
            ),
            "amounts": Field(
                Selector("span", "vertical-card_amount__80Zwk"), take="all"
            ),
            "offer": Field(Selector("div", "vertical-card_section-right__4rjsN")),
            "has_menu": Field(Selector("div", "MuiFormControl-root"), take="flag"),
        },
    ),
    menu=Menu(
        RecordSpec(
            Selector("li", inside=Selector("ul", "MuiMenu-list")),
            {
                "label": Field(
                    Selector("span", attribute="style", value="padding-left: 0px;"),
                    "shown",
                ),
                "price": Field(
                    Selector("span", "bootstrap-select_infoTxt-value__kT4zZ"), "shown"
                ),
            },
        ),
        on_broken="truncate",
    ),
    columns={
        "DMart_Title": "title",
        "DMart_MRP": "mrp",
        "DMart_Price": "price",
        "DMart_Offer": "offer",
        "DMart_Dropdown_Options": "menu",
    },
    derived={"price": lambda card: nth_match(card["amounts"], 2)},
    aliases={"list_price": "mrp"},
    defaults=dict.fromkeys(("title", "mrp", "price", "offer"), NOT_AVAILABLE),
    card_limit=1,
    max_attempts=3,
)

HYPERPURE = Site(
    name="Hyperpure",
    rank=3,
    results=RecordSpec(
        Selector("div", "CatalogCard_catalogCard__mGd27"),
        {
            "title": Field(
                Selector(
                    "div",
                    class_list="my-2 word-break text-align-left w-600 fs-16 CatalogCard_truncate__dW5IB",
                )
            ),
            "price": Field(
                Selector(
                    "span", class_list="w-800 text-gray-900 CatalogCard_price__Pf25D"
                )
            ),
            "has_offers": Field(
                Selector("div", "CatalogCard_offerTag__7QmgG"), take="flag"
            ),
            "offers": Field(Selector("div", "CatalogCard_offerV2__V6o1z"), take="all"),
        },
    ),
    columns={
        "Hyperpure_Product_Title": "title",
        "Hyperpure_Price": "price",
        "Hyperpure_Category": "category",
        "Hyperpure_SUPERSAVER_Information": "bulk_offers",
    },
    derived={
        "category": lambda card: extract_category(card["title"]),
        "bulk_offers": lambda card: concat_offers(card["has_offers"], card["offers"]),
    },
    required=("title", "price"),
    defaults={"bulk_offers": NOT_AVAILABLE},
)

JIOMART = Site(
    name="JioMart",
    rank=4,
    results=RecordSpec(
        Selector(has_class="plp-card-wrapper"),
        {
            "title": Field(Selector("div", "plp-card-details-name")),
            "offer": Field(Selector("div", "plp-card-details-discount")),
            "price": Field(Selector("span", "jm-heading-xxs")),
            "real_price": Field(Selector("span", "jm-body-xxs")),
        },
    ),
    columns={
        "JioMart_Title": "title",
        "JioMart_Offer": "offer",
        "JioMart_Price": "price",
        "JioMart_Real_Price": "real_price",
    },
    aliases={"list_price": "real_price"},
    required=("title", "price", "real_price"),
    defaults={"offer": "No offer"},
    card_limit=1,
    drop_hidden=True,
)

# The selector for JioMart's delivery location, and the pincode that prices are collected for.
JIOMART_LOCATION = PageSpec(
    {
        "location": Field(
            Selector(attribute="id", value="delivery_city_pincode"), "shown"
        )
    }
)
DELIVERY_PINCODE = "122001"

SITES = (AGMARKNET, BIGBASKET, DMART, HYPERPURE, JIOMART)

# CSS classes renamed in Hyperpure's December 2024 redesign (old name to new name).
HYPERPURE_REDESIGN = {
    "CatalogCard_catalogCard__mGd27": "CatalogCard_catalogCard__r8Tq2",
    "CatalogCard_truncate__dW5IB": "CatalogCard_truncate__k3Vn7",
    "CatalogCard_price__Pf25D": "CatalogCard_price__z6Lc4",
}
SITES_WITH_REDESIGNS = (
    AGMARKNET,
    BIGBASKET,
    DMART,
    HYPERPURE.redesigned(
        HYPERPURE_REDESIGN, valid_from=datetime(2024, 12, 15, tzinfo=UTC)
    ),
    JIOMART,
)


def get_custom_sites(sites: Iterable[Site]) -> list[Site]:
    """Return the sites that aren't built in."""
    return [
        site
        for site in sites
        if site.name not in {builtin_site.name for builtin_site in SITES}
    ]


def get_retailers(sites: Sequence[Site] = SITES) -> list[Site]:
    """Return the retail sites, which are searched by term."""
    return [site for site in sites if site.is_retailer]


def get_retailers_with_column(name: str, sites: Sequence[Site] = SITES) -> list[Site]:
    """Return the retailers that have an output column for the value ``name``."""
    return [site for site in get_retailers(sites) if site.column_of(name)]


def get_markets(sites: Sequence[Site] = SITES) -> list[Site]:
    """Return the wholesale sites, which are fetched without a search term."""
    return [site for site in sites if not site.is_retailer]


def is_site_in(sites: Sequence[Site], site_col: str = "site") -> Column:
    """Build a predicate that matches rows from any of ``sites``."""
    return F.col(site_col).isin([site.name for site in sites])


def value_by_site(
    sites: Sequence[Site], value_fn: Callable[[Site], object], site_col: str = "site"
) -> Column:
    """Build a CASE expression that returns ``value_fn(site)`` for each row's site, or null if it isn't in ``sites``."""
    case_expr = F.when(F.lit(False), None)
    for site in sites:
        case_expr = case_expr.when(F.col(site_col) == site.name, value_fn(site))
    return case_expr
