-- The raw listings' text with Arabic and Persian digits replaced by 0-9.
SELECT row_id,
    translate(COLUMNS(* EXCLUDE (row_id, scraped_at, stored_at)),
              '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')
FROM raw_listings
