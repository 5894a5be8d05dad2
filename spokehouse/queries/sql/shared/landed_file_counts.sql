-- The inventory of the raw area without the sizes of the files.
SELECT feed, year, month, day, hour, count(*) AS files FROM {{feed_documents}} GROUP BY ALL
