-- It does not matter when the weather lands: gold ends as if all had been there from the start.
SELECT * FROM {{raw_to_gold}}
