"""Declared schemas of the raw sources.

Declaring a schema avoids a full inference pass over JSON and CSV inputs,
which at scale costs a complete extra read of the data.
"""

BUSINESSES = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, is_open bigint, categories string"
)
REVIEWERS = "user_id string, name string, yelping_since string, elite string, fans bigint"
REVIEWS = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date string"
)
TIPS = "user_id string, business_id string, text string, date string, compliment_count bigint"
CHECKINS = "business_id string, date string"
SALARIES = "first string, last string, salary int"
SKILLS = "first string, last string, technology string"
ROSTER = "id int, name string, location string"
PATIENTS = "patientID bigint, name string, dateOfBirth string, lastVisitDate string"
PRODUCTS = "product_id bigint, product_name string, price int"
PRODUCT_ORDERS = "order_id bigint, product_id bigint, seller_id bigint, date string, num_pieces_sold int"
SELLERS = "seller_id bigint, seller_name string, daily_target bigint"
STAFF_DIRECTORY = "first_name string, last_name string"
