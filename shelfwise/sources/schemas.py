"""Explicit schemas for the input tables. Schema inference is never used."""

# The fields of a review export, in file order.
REVIEW_COLUMNS = (
    "id",
    "date_added",
    "date_updated",
    "product_name",
    "asins",
    "brand",
    "categories",
    "primary_categories",
    "image_urls",
    "product_keys",
    "manufacturer",
    "manufacturer_number",
    "reviews_date",
    "reviews_date_seen",
    "reviews_did_purchase",
    "reviews_do_recommend",
    "reviews_id",
    "reviews_num_helpful",
    "reviews_rating",
    "reviews_source_urls",
    "reviews_text",
    "reviews_title",
    "reviews_username",
    "source_urls",
)

REVIEWS = ", ".join(f"{name} string" for name in REVIEW_COLUMNS)
REVIEW_FILES = "file_id bigint, delivered_at timestamp, csv_text string"
REVIEW_FEED = f"message_id bigint, received_at timestamp, {REVIEWS}"
ANSWERS = (
    "answer_id bigint, username string, asins string, attempt int, answer string, "
    "answered_at timestamp"
)
TARGET_USERS = "username string, requested_at timestamp"
FEELING_WORDS = "word string, feeling string"
