"""Product sales and invoice reports."""
