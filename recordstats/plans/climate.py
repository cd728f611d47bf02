"""Jobs that follow weather over time: trends, heat waves and suspect readings of stations, and the weather before each flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordstats.functions.fields import calendar_day
from recordstats.operators.flights import DATE_FIELDS, parse_flights
from recordstats.operators.lookups import BROADCAST_ROW_LIMIT, lookup_join
from recordstats.operators.nearest import nearest
from recordstats.operators.weather import valid_readings
from recordstats.session import checkpointed

#: Days that a trend is told for: ten years.
DECADE = 3652.5


def _day(date: Column) -> Column:
    """The day of a yyyymmdd field."""
    return calendar_day(F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))


def station_temperature_trend(lines: DataFrame) -> DataFrame:
    """``(station, readings, trend)``: how fast each station warms, in degrees Celsius per decade, without the seasons.

    The trend is the slope of the least-squares line through the readings' distances from their station's mean of the same
    calendar month. It follows from six sums per station and month, which every task combines, so no station's readings are gathered. Stations
    with readings on one day only have none.
    """
    readings = valid_readings(lines, fields=("station", "date"), keep=())
    dated = readings.select("station", _day(F.col("date")).alias("day"), "temp").where("day is not null")
    x = F.datediff("day", F.lit("2000-01-01").cast("date")).cast("bigint")
    monthly = dated.select("station", F.month("day").alias("month"), x.alias("x"), F.col("temp").cast("bigint").alias("t")).groupBy("station", "month").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("t").alias("t"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("t")).alias("xt"), F.min("x").alias("first"), F.max("x").alias("last"),
    )
    # the distances of a month add up to zero, so their mean plays no part
    along = F.sum(F.col("xt") - F.col("t") * F.col("x") / F.col("n"))
    spread = F.sum("xx") - F.sum("x") * F.sum("x") / F.sum("n")
    by_station = monthly.groupBy("station").agg(
        F.sum("n").alias("readings"), along.alias("along"), spread.alias("spread"), (F.min("first") < F.max("last")).alias("days_differ")
    )
    trend = F.round(F.col("along") / F.col("spread") * DECADE / 10, 4)
    return by_station.where("days_differ").select("station", "readings", trend.alias("trend"))


def heat_waves(lines: DataFrame, share: float = 0.9, shortest: int = 2) -> DataFrame:
    """``(station, start_date, days, max_temp)``: runs of at least ``shortest`` days that are unusually hot for their station.

    A day's high is its largest valid reading. A day is hot if at least ``share`` of the station's highs lie below its own; a
    day without a valid reading ends a run. Only daily highs are shuffled, so a station holds one row for each day of its history.
    """
    readings = valid_readings(lines, fields=("station", "date"), keep=())
    dated = readings.select("station", _day(F.col("date")).alias("day"), "temp").where("day is not null")
    highs = dated.groupBy("station", "day").agg(F.max("temp").alias("high"))
    by_heat, all_days = Window.partitionBy("station").orderBy("high"), Window.partitionBy("station")
    cooler = (F.rank().over(by_heat) - 1) / F.count("*").over(all_days)
    hot = highs.withColumn("cooler", cooler).where(F.col("cooler") >= share)
    # consecutive days keep their distance to their number in order
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station").orderBy("day")))
    waves = hot.withColumn("run", run).groupBy("station", "run").agg(
        F.min("day").alias("start_date"), F.count("*").cast("int").alias("days"), F.max("high").alias("max_temp")
    )
    return waves.where(F.col("days") >= shortest).drop("run")


def suspect_temperatures(lines: DataFrame, times: float = 5, fewest: int = 10, least_spread: float = 10) -> DataFrame:
    """``(line_id, station, month, temp, usual, spread)``: valid readings far from what their station measures in that month.

    ``usual`` is the median of the station's valid readings of the month in all years, ``spread`` the median of their distances
    from it, at least ``least_spread``. Suspect are readings more than ``times`` the spread away; months with under ``fewest`` readings have none.

    Readings are first counted by value, so the exact medians come from small tables however many readings a station has.
    Only the suspect values meet the lines again.
    """
    readings = valid_readings(lines, fields=("station", "month"))
    counted = readings.groupBy("station", "month", "temp").agg(F.count("*").alias("n"))
    pooled = Window.partitionBy("station", "month")
    usual = counted.withColumns({"readings": F.sum("n").over(pooled), "usual": F.percentile("temp", 0.5, F.col("n")).over(pooled)})
    distance = F.abs(F.col("temp") - F.col("usual"))
    spread = F.greatest(F.percentile(distance, 0.5, F.col("n")).over(pooled), F.lit(float(least_spread)))
    values = usual.where(F.col("readings") >= fewest).withColumn("spread", spread).where(distance > times * F.col("spread"))
    key = ["station", "month", "temp"]
    return lookup_join(readings, checkpointed(values), key, key, ["usual", "spread"], how="inner", max_broadcast_rows=BROADCAST_ROW_LIMIT)


def last_reading_of_day(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station, day, last)``: the last valid reading (observed_at, line_id, temp) of each day at ``stations``, times in UTC."""
    readings = valid_readings(lines, fields=("station", "date", "time"))
    chosen = lookup_join(readings, stations, "station", "station", [], how="inner", max_broadcast_rows=BROADCAST_ROW_LIMIT)
    real = F.col("date").rlike(r"^[0-9]{8}\z") & F.col("time").rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z")
    day = F.when(real, F.try_to_date("date", "yyyyMMdd"))
    seconds = F.substring("time", 1, 2).try_cast("int") * 3600 + F.substring("time", 3, 2).try_cast("int") * 60
    observed_at = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + seconds)
    timed = chosen.withColumn("day", day).where("day is not null").withColumn("observed_at", observed_at)
    return timed.groupBy("station", "day").agg(F.max(F.struct("observed_at", "line_id", "temp")).alias("last"))


def flight_weather(flight_lines: DataFrame, airports: DataFrame, weather_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``(line_id, station, observed_at, temp)``: for each dated flight, the last valid temperature before its day (UTC) at the
    station nearest to its origin; NULL where none is known.

    Readings are first cut down to one per station and day, and flights to the days that each station is asked for. Only these meet, in
    the order of time, so the flights of a hub are never joined with all readings of its station.
    """
    parsed = parse_flights(flight_lines, extra_fields=DATE_FIELDS)
    flights = parsed.select("line_id", "origin", calendar_day("year", "month", "day").alias("flight_date")).where("flight_date is not null")
    near = checkpointed(nearest(airports, stations, "iata", "station"))
    placed = lookup_join(flights, near, "origin", "iata", ["station"], max_broadcast_rows=BROADCAST_ROW_LIMIT)

    asked = placed.where("station is not null").select("station", F.col("flight_date").alias("day")).distinct()
    daily = last_reading_of_day(weather_lines, near.select("station").distinct())
    # a day's last reading counts from the next day on
    timeline = asked.withColumns({"last": F.lit(None).cast(daily.schema["last"].dataType), "asked": F.lit(True)}).unionByName(
        daily.select("station", F.date_add("day", 1).alias("day"), "last", F.lit(False).alias("asked"))
    )
    so_far = Window.partitionBy("station").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = timeline.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("asked")
    answers = known.select(F.col("station").alias("at"), "day", "last")
    joined = placed.join(answers, (F.col("station") == F.col("at")) & (F.col("flight_date") == F.col("day")), "left")
    return joined.select("line_id", "station", "last.observed_at", "last.temp")
