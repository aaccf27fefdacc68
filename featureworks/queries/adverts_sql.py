"""DuckDB reference SQL for validating the advert reports on small tables."""

_ADVERT_COLUMNS = "listing_id, car_model, year, selling_price, km_driven, fuel, seller_type, transmission, owner, listed_at"

ADVERT_PREVIEW = "SELECT * FROM car_listings ORDER BY listing_id LIMIT 10"

NULL_COUNTS = """
SELECT column_name, n_nulls, (SELECT count(*) FROM car_listings) AS n_rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM car_listings) ON COLUMNS(*) INTO NAME column_name VALUE n_nulls)
"""

ADVERTS_WITHOUT_NULLS = (
    "SELECT * FROM car_listings WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(km_driven)"
)

CATEGORY_INDEX = """
SELECT column_name, category, count(*) AS n,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM (UNPIVOT car_listings ON fuel, seller_type, transmission, owner INTO NAME column_name VALUE category)
GROUP BY column_name, category
"""

INDEXED_ADVERTS = f"""
WITH numbers AS ({CATEGORY_INDEX})
SELECT listing_id, fuel, seller_type, transmission, owner,
       f.category_index::DOUBLE AS fuel_index, s.category_index::DOUBLE AS seller_type_index,
       t.category_index::DOUBLE AS transmission_index, o.category_index::DOUBLE AS owner_index
FROM car_listings
LEFT JOIN numbers f ON f.column_name = 'fuel' AND f.category = fuel
LEFT JOIN numbers s ON s.column_name = 'seller_type' AND s.category = seller_type
LEFT JOIN numbers t ON t.column_name = 'transmission' AND t.category = transmission
LEFT JOIN numbers o ON o.column_name = 'owner' AND o.category = owner
"""

FEATURE_VECTORS = f"""
SELECT listing_id, [year, km_driven, fuel_index, seller_type_index, transmission_index, owner_index] AS features,
       selling_price
FROM car_listings JOIN ({INDEXED_ADVERTS}) USING (listing_id)
WHERE list_count(features) = 6 AND isfinite(km_driven) AND selling_price IS NOT NULL
"""

ADVERT_SPLIT = """
SELECT listing_id, if(('0x' || md5('42:' || listing_id)[:8])::BIGINT % 100 < 70, 'train', 'test') AS split_name
FROM car_listings
"""

MERGED_LISTINGS = f"""
SELECT *,
       CASE WHEN arrival_id IS NULL THEN 'kept'
            WHEN listing_id IN (SELECT listing_id FROM car_listings) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT {_ADVERT_COLUMNS}, arrival_id FROM car_arrivals UNION ALL SELECT {_ADVERT_COLUMNS}, NULL FROM car_listings)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY listed_at DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1
"""
