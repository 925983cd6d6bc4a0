"""Default province lookup table for deployments that don't provide their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

# The carriers' three-digit codes for the 31 provinces of mainland China.
STANDARD_PROVINCES = {
    "100": "北京",
    "200": "广东",
    "210": "上海",
    "220": "天津",
    "230": "重庆",
    "240": "辽宁",
    "250": "江苏",
    "270": "湖北",
    "280": "四川",
    "290": "陕西",
    "311": "河北",
    "351": "山西",
    "371": "河南",
    "431": "吉林",
    "451": "黑龙江",
    "471": "内蒙古",
    "531": "山东",
    "551": "安徽",
    "571": "浙江",
    "591": "福建",
    "731": "湖南",
    "771": "广西",
    "791": "江西",
    "851": "贵州",
    "871": "云南",
    "891": "西藏",
    "898": "海南",
    "931": "甘肃",
    "951": "宁夏",
    "971": "青海",
    "991": "新疆",
}


def standard_provinces(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_PROVINCES`` as a DataFrame of literals, so Spark knows it is small."""
    province_map = create_map(
        *(lit(text) for pair in STANDARD_PROVINCES.items() for text in pair)
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        explode(province_map).alias("province_code", "province_name")
    )
