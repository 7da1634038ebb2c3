SELECT * REPLACE (revenue::DOUBLE AS revenue)
FROM facts
