"""A small hand-made attribution case with outputs worked out from the rules.

All ids, times and amounts are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from touchcredit.sources.schemas import AD_SPEND, CONVERSIONS, RAW_EVENTS

# The spaces in s01 are deliberate; s09 and s10 tie and are listed out of order.
RAW_EVENTS_CSV = """session_id,user_id,event_timestamp,channel,campaign,device,page_visited,session_duration_seconds
s01,u1,2024-01-01 10:00:00, Paid_Search , SPRING,Mobile, /Home ,60
s02,u1,2024-01-08 10:00:00,email,welcome,mobile,/blog,60
s03,u1,2024-01-15 09:00:00,direct,,mobile,/home,60
s04,u1,2024-01-15 10:00:00,email,welcome,mobile,/checkout,60
s05,u1,2024-01-16 10:00:00,email,welcome,mobile,/home,60
s06,u2,2024-01-01 23:00:00,paid_search,spring,desktop,/home,60
s07,u2,2024-01-02 01:00:00,referral,,desktop,/checkout,60
s08,u3,2024-01-08 12:00:00,email,welcome,tablet,/checkout,60
s10,u4,2024-01-03 08:00:00,organic_search,,mobile,/blog,60
s09,u4,2024-01-03 08:00:00,paid_social,video,mobile,/home,60
s11,u4,2024-01-03 12:00:00,paid_social,video,mobile,/checkout,60
s12,u5,2024-01-04 12:00:00,email,welcome,mobile,/home,60
s13,u6,2024-01-06 12:00:00,direct,,mobile,/home,60
s14,u7,2024-01-04 12:00:00,direct,,mobile,/home,60
,u1,2024-01-02 12:00:00,email,welcome,mobile,/home,60
s16,,2024-01-02 12:00:00,email,welcome,mobile,/home,60
s17,u1,,email,welcome,mobile,/home,60
"""

# u5 did not buy, u6 bought before their only touch, u7 has no order value.
CONVERSIONS_CSV = """user_id,converted,conversion_timestamp,order_value
u1,True,2024-01-15 10:00:00,100.00
u2,True,2024-01-02 01:00:00,50.00
u3,True,2024-01-08 12:00:00,30.00
u4,True,2024-01-03 12:00:00,10.00
u5,False,,
u6,True,2024-01-05 12:00:00,70.00
u7,True,2024-01-05 12:00:00,
"""

AD_SPEND_CSV = """spend_date,channel,campaign,spend_usd,impressions
2024-01-01,paid_search,spring,40.00,1000
2024-01-01, PAID_SEARCH ,spring,20.00,2000
2024-01-02,referral,,5.00,100
2024-01-03,paid_social,video,4.00,800
2024-01-08,email,welcome,10.00,0
2024-01-15,email,welcome,0.00,300
2024-01-15,email,welcome,-5.00,100
2024-01-20,email,welcome,25.00,500
"""


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    if kind == "date":
        return dt.date.fromisoformat(text)
    if kind == "bigint":
        return int(text)
    if kind == "double":
        return float(text)
    if kind == "boolean":
        return text == "True"
    return text


def frame(spark, text: str, schema):
    rows = list(csv.reader(io.StringIO(text)))[1:]
    fields = [f for f in schema.fields if f.name != "loaded_at"]
    data = []
    for r in rows:
        values = [_value(v, f.dataType.simpleString()) for v, f in zip(r, fields)]
        if any(f.name == "loaded_at" for f in schema.fields):
            values.append(dt.datetime(2024, 2, 1))
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def sources(spark):
    return (
        frame(spark, RAW_EVENTS_CSV, RAW_EVENTS),
        frame(spark, CONVERSIONS_CSV, CONVERSIONS),
        frame(spark, AD_SPEND_CSV, AD_SPEND),
    )
