"""Column expressions and typed views of plays, shared by downstream analyses.

In a play, the player completes three setup pages, selects coins and a leverage, may request two
hints, and sells up to three slots during a 60-second round. Coins and sells arrive as JSON strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.json_text import parse_strict
from tickplay.functions.times import to_utc_date
from tickplay.operators.quantiles import exact_quantile

PAGES = SLOTS = (1, 2, 3)
HINTS = (1, 2)
SELL_COLUMNS = tuple(f"userselltime_{slot}" for slot in SLOTS)
ROUND_SECONDS = 60
STARTING_BALANCE = 1_000_000
MAX_LEVERAGE = 100
# The top plays are those at or above this percentile of the final balance.
TOP_PERCENTILE = 90

# The front end serializes nearly all coins and sells in these canonical formats. Matching values
# take a string-splitting fast path, several times cheaper than the JSON parser used for the rest.
_CANONICAL_COINS_PATTERN = r'\A\["[\w-]++"(?:,"[\w-]++")*+\]\z'
_CANONICAL_SELL_PATTERN = r'\A\{"coin":"[\w-]++","time":[1-9]?\d\}\z'


def coin_list() -> Column:
    """Parse the `coins` JSON array, keeping non-strings as JSON text; null if it is not an array."""
    return F.coalesce(parse_canonical_coins(), parse_strict("coins", "array<string>"))


def parse_canonical_coins() -> Column:
    """Split `coins` into an array of names if it is in the canonical format; otherwise null."""
    names = F.expr("""split(replace(btrim(coins, '[]'), '"'), ',')""")
    return F.when(F.col("coins").rlike(_CANONICAL_COINS_PATTERN), names)


def coin_set() -> Column:
    """Return a play's distinct, non-null coins, or null if `coins` is not a JSON array."""
    return F.array_except(coin_list(), F.array(F.lit(None).cast("string")))


def sell(name: str) -> Column:
    """Parse the sell in column `name` into a struct of `coin` and `time`.

    `time` is null unless it is a 32-bit integer literal.
    """
    coin = F.expr(f"""substring_index(substring({name}, 10), '"', 1) AS coin""")
    time = F.expr(f"int(btrim(substring_index({name}, ':', -1), '}}')) AS time")
    parsed = parse_strict(name, "struct<coin: string, time: int>")
    return F.when(is_canonical_sell(name), F.struct(coin, time)).otherwise(parsed)


def is_canonical_sell(name: str) -> Column:
    """Return whether column `name` contains a complete sell in the canonical format."""
    return F.col(name).rlike(_CANONICAL_SELL_PATTERN)


def page_time(page: int) -> Column:
    """Return the seconds remaining on a setup page. The timers on pages 1 and 2 are 32-bit."""
    seconds = F.col(f"remainingtime_{page}")
    return seconds if page == 3 else seconds.try_cast("int")


def used_hint(hint: int) -> Column:
    """Return whether the hint was used, treating null as false."""
    return F.col(f"airecommend_{hint}").eqNullSafe(True)


def downcast_page_times(plays: DataFrame) -> DataFrame:
    """Downcast page times to their timers' integer types; values that overflow become null."""
    return plays.withColumns(
        {f"remainingtime_{page}": page_time(page) for page in PAGES}
    )


def assign_play_identity(raw_plays: DataFrame) -> DataFrame:
    """Build a composite key for plays that have either a `play_id` or a `post_id`.

    The gateway assigns play and post IDs independently, so they can collide. Both are coalesced
    into `play_id`, and `is_posted` records which kind of ID it is.
    """
    key_columns = {
        "is_posted": F.col("play_id").isNull(),
        "play_id": _require_id("play_id", "post_id"),
    }
    return raw_plays.withColumns(key_columns).drop("post_id")


def get_play_key_columns(plays: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a play. Sorting by them puts posted plays last."""
    return [name for name in ("is_posted", "play_id") if name in plays.columns]


def deduplicate_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the play key columns and `columns`, dropping duplicate deliveries.

    Redeliveries are exact copies, so only the selected columns need to be shuffled. A play with a
    null ID raises an error because it cannot be distinguished from other plays.
    """
    validated = plays.withColumn("play_id", _require_id("play_id"))
    return validated.select(*get_play_key_columns(plays), *columns).distinct()


def filter_named_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a non-null username. Usernames match exactly, and the empty string is valid."""
    return plays.filter(F.col("username").isNotNull())


def compute_top_decile_threshold(plays: DataFrame) -> float | None:
    """Return the lowest balance in the top decile, or None if all balances are null or NaN."""
    return exact_quantile(plays, "balance", TOP_PERCENTILE)


def is_top(threshold: float | None) -> Column:
    """Return whether the balance is at least `threshold`. NaN ranks above every number."""
    if threshold is None:
        return F.lit(False)
    # The explicit NaN check prevents Parquet min/max pruning, whose statistics ignore NaN.
    return F.coalesce(
        F.isnan("balance") | (F.col("balance") >= threshold), F.lit(False)
    )


def with_top_decile_flag(plays: DataFrame) -> DataFrame:
    """Add an `is_top` flag for rows in the top decile by balance."""
    return plays.withColumn("is_top", is_top(compute_top_decile_threshold(plays)))


def top_plays(plays: DataFrame) -> DataFrame:
    """Return the rows in the top decile by balance, each with the exact `threshold`."""
    threshold = compute_top_decile_threshold(plays)
    return plays.filter(is_top(threshold)).select(
        "play_id",
        "username",
        "balance",
        F.lit(threshold).cast("double").alias("threshold"),
    )


def normalize_plays(plays: DataFrame) -> DataFrame:
    """Return one typed row per play, with `play_day` added and JSON columns parsed into arrays."""
    deduplicated = deduplicate_plays(
        plays,
        *(name for name in plays.columns if name not in get_play_key_columns(plays)),
    )
    return deduplicated.withColumn("sells", F.array(*map(sell, SELL_COLUMNS))).select(
        *get_play_key_columns(plays),
        to_utc_date("received_at").alias("play_day"),
        "username",
        F.coalesce(coin_list(), F.array()).alias("coins"),
        F.array(*map(page_time, PAGES)).alias("remaining_times"),
        F.col("sells.coin").alias("sell_coins"),
        F.col("sells.time").alias("sell_times"),
        "leverage",
        "airecommend_1",
        "airecommend_2",
        "balance",
    )


def explode_sells(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode plays into one row per non-null slot: `columns`, `slot`, `coin` and `sell_time`."""
    return parse_sells(explode_raw_sells(plays, *columns))


def explode_raw_sells(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode plays into one row per non-null slot: `columns`, `slot` and the unparsed `sell`."""
    slots = [
        F.struct(F.lit(slot).alias("slot"), F.col(name).alias("sell"))
        for slot, name in zip(SLOTS, SELL_COLUMNS)
    ]
    return plays.select(*columns, F.inline(F.array(*slots))).filter(
        F.col("sell").isNotNull()
    )


def parse_sells(raw_sells: DataFrame) -> DataFrame:
    """Replace the `sell` JSON string with `coin` and `sell_time`, parsing it only once."""
    fields = F.inline(F.array(sell("sell"))).alias("coin", "sell_time")
    return raw_sells.select("*", fields).drop("sell")


def build_sell_events(plays: DataFrame) -> DataFrame:
    """Return one row per sell; `selected` indicates whether the coin is in the play's coin list."""
    with_coins = deduplicate_plays(plays, "coins", *SELL_COLUMNS).withColumn(
        "held", coin_list()
    )
    sells = explode_sells(with_coins, "play_id", "held").filter(
        F.col("coin").isNotNull()
    )
    is_selected = F.coalesce(F.array_contains("held", F.col("coin")), F.lit(False))
    return sells.select(
        "play_id", "slot", "coin", "sell_time", is_selected.alias("selected")
    )


def _require_id(*id_columns: str) -> Column:
    return F.coalesce(
        *id_columns, F.raise_error(f"a play has no {' and no '.join(id_columns)}")
    )
