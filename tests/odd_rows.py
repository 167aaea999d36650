"""Edge-case rows for every input table. All titles, URLs and malformed markup are synthetic."""

import random

from tests.support import arrow_table, at, make_listing

SOURCES = [
    "Noon",
    "Noon",
    "Amazon",
    "Amazon",
    "Jumia",
    "Jumia",
    "noon",
    "Souk",
    "",
    None,
]
TITLES = [
    None,
    "",
    " \t",
    "N/A",
    '🔥 Q+Bytel Kel (2025) 15.6" Intel Core i7-13650HX, 16GB RAM, 512GB SSD, RTX 4060 Ti',
    "kestrune nord\xa0Air – ١٥.٦ inch، ١٦GB DDR5، ٥١٢GB NVMe، Apple M4 Pro",
    "xVerlano_ M.Z.K Go\nAMD Ryzen AI MAX+ 395, RAM 256GB, 1 tb hdd, AMD Radeon 8060S",
    "MxZxK sleeve, fits ZÉPHRANE - 27 inch or 14 inch",
    "Verlano 8GB RAM Intel Core i5",
    "Sarnex Crème Intel Core i5² Crème Intel UHD ",
    "Solo",
    "Verlano Slim " + "very " * 300 + "Snapdragon X Elite 16GB 512GB SSD",
]
PRICES = [
    None,
    "",
    ".",
    "1.2.3",
    "0",
    "-50",
    "9" * 400,
    "1.015",
    "1.014",
    "٢٥،٣٠٠",
    "5.",
    ".5",
]
COMMON_PRICES = ["1,000", "1000.00", "900", "EGP 901", "2,000", "500"]
RATINGS = [None, "", "4,3", "NaN", "1e3", "1d", " 4.5\xa0", "+5", "-1", "43", "٤.٢"]
REVIEWS = [None, "(1,234)", "1.001K", "12.9", "17+", "3 K", "[7]", "-2", "9" * 30, "٢k"]
SCREENS = [None, "10", "21 inch", "9.9", "15.6 in.", '313"', "١٤"]
RAMS = [
    None,
    "",
    "128GB",
    " 256gb  nvme\xa0",
    "1GB",
    "0GB",
    "DDR5 16GB",
    "Not  Specified",
    "NAN",
]
STORAGES = [
    None,
    " ",
    "8GB",
    "16GB SSD",
    "16.5 gb hdd",
    "1TB",
    "1TB HDD",
    "__unknown__",
]
BRANDS = [None, " ", "nan", "e-tek4vo", "O'RYMMO", "Kestrune \t Nord", "all", "فيرلانو"]
PROCESSORS = [
    None,
    "",
    " MediaTek 520\xa0",
    "apple m12",
    "Core Ultra 5 or ultra 9",
    "ALL",
]
GPUS = [None, None, " ", "RX 7600", "rtx3050 or RTX 4070", "Not Specified"]
URLS = [None, "", "?page=2", "#top", "ftp://shop.example/x"]
IMAGES = [None, "", "data:image/png,x", "http://img.example/1", "https://img.example/2"]

NOON_CARD = (
    '<div data-qa="plp-product-box"><h2 data-qa="plp-product-box-name">{}</h2>{}</div>'
)
NOON_PRICE = '<p data-qa="plp-product-box-price"><strong>1,000</strong></p>'
AMAZON_CARD = (
    '<div data-component-type="s-search-result" data-asin="{}"><h2><span>{}</span></h2>'
    '<i class="a-price-whole">1,000.</i><i class="a-price-fraction">00</i></div>'
)
JUMIA_CARD = (
    '<article class="prd"><a class="core" href="{}"><h3 class="name">{}</h3>'
    '<div class="prc">EGP 1,000</div></a></article>'
)
FULL_TITLE = "Verlano Tie, Intel Core i7, 16GB RAM, 512GB SSD"

EXPORTS = [
    "",
    "",
    "\ufeff",
    "\ufeffname,price\r\n",
    '\n\nprice,name,extra\n1,"a, ""b""\r\nc\\",x\n\n2\n3,too,many,\n"4", NA ,\n""\n5,"N/A"',
    '\ufeff"source",name,price,brand\r\nSouk,Verlano Go,7,\r\nNoon,Sarnex One,8,null\r\n,,,,\r\n',
    '\ufeff"source",name,price,brand\r\nSouk,Verlano Go,7,\r\nNoon,Sarnex One,8,null\r\n,,,,\r\n',
    f'Name,name,price,source\nx,"{FULL_TITLE}",1,Jumia\nx,"{FULL_TITLE}",1,Amazon\n',
]


def _make_raw_listings(choice) -> list[dict]:
    dirty_rows = [
        make_listing(
            row_id,
            name=choice(TITLES),
            price=choice(PRICES + COMMON_PRICES),
            rating=choice(RATINGS),
            reviews_count=choice(REVIEWS),
            screen_size=choice(SCREENS),
            processor=choice(PROCESSORS),
            ram=choice(RAMS + ["16GB"] * 3),
            storage=choice(STORAGES),
            gpu=choice(GPUS),
            url=choice(URLS + [f"https://shop.example/{row_id}"] * 5),
            image=choice(IMAGES),
            source=choice(SOURCES),
            brand=choice(BRANDS),
        )
        for row_id in range(-400, 0)
    ]
    # A few listings of one configuration, scraped at tied timestamps, on hour, day and week
    # boundaries, exactly a week apart, and after a multi-week gap with no data at all.
    time_boundary_rows = [
        make_listing(
            row_id,
            price=choice(COMMON_PRICES),
            url=f"https://shop.example/{choice('aab')}{choice(['', '?x=1#y', '#y?x'])}",
            source=choice(SOURCES),
            scraped_at=(
                scraped_at := at(
                    days=choice([0, 1, 7, 8, 15, 112]),
                    minutes=choice([0, 0, 10, 20, 30, 40, 60, 70]),
                    microseconds=choice([-1, 0, 0, 1]),
                )
            ),
            stored_at=choice(
                [scraped_at, scraped_at + (at(hours=2) - at()), at(days=120)]
            ),
        )
        for row_id in range(10**12, 10**12 + 600)
    ]
    return dirty_rows + time_boundary_rows


def _make_crawls(choice) -> list[dict]:
    return [
        {
            "crawl_id": crawl_id,
            "source": _get_crawl_source(crawl_id),
            "base_url": choice([None, "", "https://shop.example/{n}?q=$1"]),
            "max_pages": {1001: None, 1002: 0}.get(
                crawl_id, choice([-1, 1, 2, 3, 10, 10])
            ),
            "capture": choice(["pages", "pages", "cards"]),
            "started_at": at(),
        }
        for crawl_id in range(996, 1036)
    ]


def _get_crawl_source(crawl_id: int) -> str:
    return ["Noon", "Amazon", "Jumia", "Souk"][crawl_id % 4]


def _make_visits(rng) -> list[dict]:
    """Generate page visits with missing and invalid page numbers, for known and unknown crawls."""
    return [
        {
            "crawl_id": crawl_id,
            "source": _get_crawl_source(crawl_id + (rng.random() < 0.05)),
            "page_no": page_no,
            "fetched_at": at(days=crawl_id % 11, seconds=page_no % 100),
            "stored_at": at(days=12),
        }
        for crawl_id in range(1000, 1040)
        for page_no in [-1, 0, 1, 2, 3, 4, 5, 2**31 - 1]
        if rng.random() < (0.9 if 1 <= page_no <= 5 else 0.2)
    ]


def _make_cards(rng) -> list[dict]:
    choice = rng.choice
    cards = [
        {
            **visit,
            "card_pos": card_pos,
            "listing_id": choice([None, "", "A", "a", "B", "C", "D", "E"]),
            "name": choice(TITLES),
            "price": choice(PRICES),
            "price_whole": choice([None, "", "1,000", "1,000.", "7..", "8.\n"]),
            "price_fraction": choice([None, "", "50"]),
            "rating": choice([None, "", " 4", "4.3 of 5", "4\xa0of 5"]),
            "reviews_count": choice(REVIEWS),
            "url": choice(URLS),
            "image": choice(IMAGES),
        }
        for visit in _make_visits(rng)
        for card_pos in range(1, rng.randint(2, 5))
    ]
    return cards + rng.sample(cards, 60)


def _make_pages(rng) -> list[dict]:
    def render_card(source: str) -> str:
        key = rng.choice(["", "a", "b", "c", "d", "e", "N/A", FULL_TITLE])
        if source == "Noon":
            return NOON_CARD.format(key, NOON_PRICE)
        template = AMAZON_CARD if source == "Amazon" else JUMIA_CARD
        return template.format(key, rng.choice(["", FULL_TITLE]))

    def render_page(source: str) -> str | None:
        return (
            "".join(render_card(source) for _ in range(rng.choice([0, 1, 2, 3, 3, 4])))
            or None
        )

    pages = [
        {
            **visit,
            "url": "https://shop.example/list/",
            "html": render_page(visit["source"]),
        }
        for visit in _make_visits(rng)
    ]
    return pages + rng.sample(pages, 30)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    keys = [None, "", "A", "A", "Solo", "solo", "#top "]
    tables = {
        "sites": [],
        "brand_names": [
            ("", "Nobody"),
            ("MZK", "A first brand"),
            ("(2025)", "Bracketed"),
        ],
        "crawls": _make_crawls(rng.choice),
        "listing_pages": _make_pages(rng),
        "cards": _make_cards(rng),
        "seen_keys": [
            (source, key, at(days=-age), at(days=5 - age))
            for source in ("Noon", "Amazon", "Souk")
            for age, key in enumerate(keys)
        ],
        "listing_files": [
            (-1 - index, "odd name/٪ +1.txt", content, at())
            for index, content in enumerate(EXPORTS)
        ],
        "raw_listings": _make_raw_listings(rng.choice),
        "match_labels": [
            (-n, -n, -n - 1, rng.choice([None, False])) for n in range(380, 410)
        ],
        "laptop_labels": [
            (-1, True),
            (-1, False),
            (-2, None),
            (-3, False),
            (-9999, True),
        ],
    }
    return {name: arrow_table(name, rows).to_pylist() for name, rows in tables.items()}
