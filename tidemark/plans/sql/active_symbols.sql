-- Watchlist rows that are active (NULL and false are not).
SELECT symbol, company, sector FROM watchlist WHERE is_active
