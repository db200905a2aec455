"""Business reports on sales, logistics, geography, buyers, sellers, payments and reviews."""
