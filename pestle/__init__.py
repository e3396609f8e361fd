"""Order, sales, customer, wallet and stock reporting for an online pharmacy, built on Spark."""
