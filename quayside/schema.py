"""Column names and declared schemas of the shipment tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = "id"
WAREHOUSE = "warehouse_block"
MODE = "mode_of_shipment"
CALLS = "customer_care_calls"
RATING = "customer_rating"
COST = "cost_of_product"
PURCHASES = "prior_purchases"
IMPORTANCE = "product_importance"
GENDER = "gender"
DISCOUNT = "discount_offered"
WEIGHT = "weight_in_gms"
OUTCOME = "reached_on_time"

CATEGORICALS = (WAREHOUSE, MODE, IMPORTANCE, GENDER)
NUMERICS = (CALLS, RATING, COST, PURCHASES, DISCOUNT, WEIGHT)

# Outcome flag values. Despite the column name, the models and most reports treat 1 as late. The
# exploration and performance reports treat its mean as the on-time rate, and document this.
ON_TIME = 0
LATE = 1

# Maps the headers of the shop's CSV export, in file order, to this library's column names.
EXPORT_HEADERS = {
    "ID": ID,
    "Warehouse_block": WAREHOUSE,
    "Mode_of_Shipment": MODE,
    "Customer_care_calls": CALLS,
    "Customer_rating": RATING,
    "Cost_of_the_Product": COST,
    "Prior_purchases": PURCHASES,
    "Product_importance": IMPORTANCE,
    "Gender": GENDER,
    "Discount_offered": DISCOUNT,
    "Weight_in_gms": WEIGHT,
    "Reached.on.Time_Y.N": OUTCOME,
}

# Short column aliases used in published tables.
SHORT_NAMES = {
    WAREHOUSE: "warehouse",
    MODE: "mode",
    CALLS: "calls",
    RATING: "rating",
    COST: "cost",
    PURCHASES: "purchases",
    IMPORTANCE: "importance",
    DISCOUNT: "discount",
    WEIGHT: "weight",
    OUTCOME: "late",
}

SHIPMENT_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField(WAREHOUSE, StringType()),
        StructField(MODE, StringType()),
        StructField(CALLS, IntegerType()),
        StructField(RATING, IntegerType()),
        StructField(COST, IntegerType()),
        StructField(PURCHASES, IntegerType()),
        StructField(IMPORTANCE, StringType()),
        StructField(GENDER, StringType()),
        StructField(DISCOUNT, IntegerType()),
        StructField(WEIGHT, IntegerType()),
        StructField(OUTCOME, IntegerType()),
    ]
)
SHIPMENT_COLUMNS = tuple(SHIPMENT_SCHEMA.names)

EXPORT_SCHEMA = StructType(
    [
        StructField(header, SHIPMENT_SCHEMA[name].dataType)
        for header, name in EXPORT_HEADERS.items()
    ]
)

CLEANED_SCHEMA = StructType(
    [
        *SHIPMENT_SCHEMA,
        StructField("cost_per_gram", DoubleType()),
        StructField("weight_category", StringType()),
        StructField("cost_category", StringType()),
        StructField("high_maintenance", IntegerType()),
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        *SHIPMENT_SCHEMA,
    ]
)

SCORE_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField("model_name", StringType()),
        StructField("probability", DoubleType()),
        StructField(OUTCOME, IntegerType()),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
