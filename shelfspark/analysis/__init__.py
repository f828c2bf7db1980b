"""Reports over the stored tables: prices, sales, reviews, brands and word networks."""
