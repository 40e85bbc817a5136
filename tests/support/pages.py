"""Build synthetic HTML pages for the five sites. Fields set to ``None`` are omitted."""

# CSS class names and inline styles used by each site.
BB_CARD = "SKUDeck___StyledDiv-sc-1e5d9gk-0"
BB_BRAND = "BrandName___StyledLabel2-sc-hssfrl-1"
BB_PRICE = "Pricing___StyledLabel-sc-pldi2d-1"
BB_ORIGINAL = "Pricing___StyledLabel2-sc-pldi2d-2"
BB_DISCOUNT = "Tags___StyledLabel2-sc-aeruf4-1"
BB_PACK = "PackChanger___StyledLabel-sc-newjpv-1"
BB_ITEM = "PackChanger___StyledDiv-sc-newjpv-4"
BB_ITEM_PRICE = "PackChanger___StyledLabel4-sc-newjpv-6"
DM_CARD = "vertical-card_card-vertical__Q8seS"
DM_TITLE = "vertical-card_title__pMGg9"
DM_STRIKETHROUGH_STYLE = "text-decoration: line-through;"
DM_AMOUNT = "vertical-card_amount__80Zwk"
DM_OFFER = "vertical-card_section-right__4rjsN"
DM_MENU_FLAG = "MuiFormControl-root"
DM_MENU = "MuiMenu-list"
DM_ITEM_LABEL = "padding-left: 0px;"
DM_ITEM_PRICE = "bootstrap-select_infoTxt-value__kT4zZ"
HP_CARD = "CatalogCard_catalogCard__mGd27"
HP_TITLE = "my-2 word-break text-align-left w-600 fs-16 CatalogCard_truncate__dW5IB"
HP_PRICE = "w-800 text-gray-900 CatalogCard_price__Pf25D"
HP_OFFER_TAG = "CatalogCard_offerTag__7QmgG"
HP_OFFER = "CatalogCard_offerV2__V6o1z"
JM_CARD = "plp-card-wrapper"
JM_TITLE = "plp-card-details-name"
JM_OFFER = "plp-card-details-discount"
JM_PRICE = "jm-heading-xxs"
JM_REAL_PRICE = "jm-body-xxs"


def render_element(tag, value, *content, attribute="class"):
    return (
        ""
        if None in content
        else f'<{tag} {attribute}="{value}">{"".join(content)}</{tag}>'
    )


def render_bigbasket_card(
    brand="Farmly",
    name="Onion",
    price="₹40",
    original_price="₹50",
    discount="20% OFF",
    packs=("1 kg",),
):
    return render_element(
        "div",
        f"{BB_CARD} extra",
        render_element("span", BB_BRAND, brand),
        render_element("h3", "block m-0", name),
        *(render_element("span", BB_PACK, pack) for pack in packs),
        render_element("span", BB_PRICE, price),
        render_element("span", BB_ORIGINAL, original_price),
        render_element("span", BB_DISCOUNT, discount),
    )


def bigbasket_menu(*items):
    options = (
        render_element(
            "div",
            BB_ITEM,
            render_element("div", "w-3/4", label),
            render_element("span", BB_ITEM_PRICE, price),
        )
        for label, price in items
    )
    return render_element(
        "ul", "listbox", *(f"<li>{option}</li>" for option in options), attribute="role"
    )


def render_dmart_card(
    title=" Onion : 1 kg ",
    mrp="50",
    price="38",
    offer="<b>₹12</b><b>OFF</b>",
    menu=True,
    style=DM_STRIKETHROUGH_STYLE,
):
    return render_element(
        "div",
        DM_CARD,
        render_element("div", DM_TITLE, title),
        render_element(
            "span",
            style,
            mrp and "₹" + render_element("span", DM_AMOUNT, mrp),
            attribute="style",
        ),
        render_element("span", DM_AMOUNT, price),
        render_element("div", DM_OFFER, offer),
        render_element("div", DM_MENU_FLAG) * menu,
    )


def dmart_menu(*items):
    options = (
        render_element("span", DM_ITEM_LABEL, label, attribute="style")
        + render_element("span", DM_ITEM_PRICE, price)
        for label, price in items
    )
    return render_element("ul", DM_MENU, *(f"<li>{option}" for option in options))


def render_hyperpure_card(
    title="Onion, Large, 5 kg",
    price="&nbsp;₹180 ",
    offers=(),
    tag=False,
    price_classes=HP_PRICE,
):
    return render_element(
        "div",
        HP_CARD,
        render_element("div", HP_TITLE, title),
        render_element("span", price_classes, price),
        render_element("div", HP_OFFER_TAG) * tag,
        *(render_element("div", HP_OFFER, offer) for offer in offers),
    )


def render_jiomart_card(
    title="Onion 1 kg", offer="20% OFF", price="₹36.00", real_price="₹45.00"
):
    return render_element(
        "a",
        JM_CARD,
        render_element("div", JM_TITLE, title),
        render_element("span", JM_PRICE, price),
        render_element("span", JM_REAL_PRICE, real_price),
        render_element("div", JM_OFFER, offer),
    )


def render_location(text):
    return render_element("span", "delivery_city_pincode", text, attribute="id")


def render_commodity(name, cells=None):
    row = (
        '<tr><td><input type="image"></td>'
        + ("" if name is None else f"<td>{name}</td>")
        + "</tr>"
    )
    details = "".join(f"<td>{cell}</td>" for cell in cells or ())
    table = f"<table><tr><th>Variety</th></tr><tr>{details}</tr></table>"
    return row if cells is None else f"{row}<tr><td>{table}</td></tr>"


def section(*commodities, title="Vegetables"):
    return render_element("table", title, *commodities, attribute="title")
