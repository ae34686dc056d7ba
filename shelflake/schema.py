"""Schema of the silver sales table, and the header aliases and month names used in retailer exports."""

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

MEASURES = ("sales_units", "sales_rub", "sales_tons", "cost_rub")
PARTITION_COLUMNS = ("retail_chain", "year", "month")
OUTLET_KEY_COLUMNS = ("retail_chain", "trade_point")
LOCATION = ("branch", "region", "city", "address", "distribution_center")

# Populated during ingestion, never read from a source column.
DERIVED_COLUMNS = ("year", "month", "source_file")

SILVER_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("period", StringType())
    .add("retail_chain", StringType())
    .add("category", StringType())
    .add("category_2", StringType())
    .add("supplier", StringType())
    .add("brand", StringType())
    .add("product_name", StringType())
    .add("uni_product_name", StringType())
    .add("grammage", StringType())
    .add("flavor", StringType())
    .add("sales_units", DoubleType())
    .add("sales_rub", DoubleType())
    .add("sales_tons", DoubleType())
    .add("cost_rub", DoubleType())
    .add("year", IntegerType())
    .add("month", IntegerType())
    .add("source_file", StringType())
    .add("branch", StringType())
    .add("region", StringType())
    .add("city", StringType())
    .add("address", StringType())
    .add("distribution_center", StringType())
    .add("trade_point", StringType())
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)

# Default retail chain for the staging table and the marts.
DEFAULT_CHAIN = "Пятёрочка"

# Files above this size are classified as large.
LARGE_FILE_BYTES = 1_000_000

# Accepted header spellings for each silver column. Trailing spaces are significant,
# and "_c0" is the name given to an empty first header.
HEADER_SPELLINGS = {
    "id": ("_c0",),
    "period": ("Период", "период", "Period"),
    "retail_chain": ("Сеть", "Сеть ", "сеть", "Retail"),
    "category": ("Категория", "категория", "Category"),
    "category_2": ("Категория 2", "категория 2", "Category 2", "Тип основы"),
    "supplier": ("Поставщик", "поставщик", "Supplier", "Поставщики"),
    "brand": ("Бренд", "Бренды", "бренд", "Brand"),
    "product_name": ("Наименование", "наименование", "Product"),
    "uni_product_name": ("УНИ Наименование", "уни наименование", "UNI Name"),
    "grammage": ("Граммовка", "граммовка", "Grammage"),
    "flavor": ("Вкус", "Вкусы", "вкус", "вкусы", "Flavor"),
    "sales_units": ("Продажи, шт", "Продажи, шт ", "продажи, шт", "Sales Units"),
    "sales_rub": ("Продажи, руб", "Продажи, руб ", "продажи, руб", "Sales RUB"),
    "sales_tons": ("Продажи, тонн", "Продажи, тонн ", "продажи, тонн", "Sales Tons"),
    "cost_rub": (
        "Себест., руб",
        "Себест., руб ",
        "себест., руб",
        "Cost RUB",
        "Себест. Руб",
    ),
    "branch": ("Филиал ",),
    "region": ("Регион",),
    "city": ("Город ",),
    "address": ("Адрес",),
    "distribution_center": ("РЦ",),
    "trade_point": ("ТТ",),
}
HEADER_ALIASES = {
    header: column for column, headers in HEADER_SPELLINGS.items() for header in headers
}

# Month names as they appear in object keys, including one misspelling that occurs in real exports.
MONTH_NUMBERS = {
    "january": 1,
    "february": 2,
    "march": 3,
    "april": 4,
    "may": 5,
    "june": 6,
    "july": 7,
    "august": 8,
    "september": 9,
    "ceptember": 9,
    "october": 10,
    "november": 11,
    "december": 12,
}
