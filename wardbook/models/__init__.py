"""The data model: five staging views over the raw table, and the fact table and two dimensions built from them."""
