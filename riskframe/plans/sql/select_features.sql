-- Numeric columns other than the id columns, values unchanged.
SELECT Amount, Value, PricingStrategy FROM transactions
