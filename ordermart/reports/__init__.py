"""Exact reports on revenue, products, customers, orders and deliveries."""
