"""What the tables and columns of the gold layer mean, as SQL users read it in their catalog."""

from __future__ import annotations

#: For each published object: what it is as a whole, then each column in order.
GOLD_DESCRIPTIONS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_customers": ("Customers with their personal data and country, one row each", {
        "customer_key": "Surrogate key of the customer row, used by the sales fact",
        "customer_id": "Number by which the CRM knows the customer",
        "customer_number": "Customer code shared by the CRM and the ERP",
        "first_name": "First name",
        "last_name": "Family name",
        "country": "Country where the customer lives, such as Australia",
        "marital_status": "Married, Single or n/a",
        "gender": "Female, Male or n/a",
        "birthdate": "Date of birth",
        "create_date": "Date when the customer record was created",
    }),
    "dim_products": ("Products as sold today, with their categories, one row each", {
        "product_key": "Surrogate key of the product row, used by the sales fact",
        "product_id": "Number by which the CRM knows this version of the product",
        "product_number": "Structured product code, as order lines name it",
        "product_name": "Name with details such as type, colour and size",
        "category_id": "Code of the product's category",
        "product_categories": "Broad group of the product, such as Bikes or Components",
        "subcategories": "Finer group within the category",
        "maintenance": "Whether the product needs maintenance: Yes or No",
        "cost": "Base cost of one unit in whole currency units",
        "product_line": "Line the product belongs to, such as Road or Mountain",
        "start_date": "Date from which the product has been sold in this version",
    }),
    "fact_sales": ("Sales, one row for each order line", {
        "order_number": "Code of the order, such as SO54496",
        "product_key": "Product sold: key into dim_products",
        "customer_key": "Customer who ordered: key into dim_customers",
        "order_date": "Date of the order",
        "shipping_date": "Date when the order was shipped",
        "due_date": "Date when the payment was due",
        "sales_amount": "Value of the line in whole currency units",
        "quantity": "Units ordered",
        "price": "Price of one unit in whole currency units",
    }),
    "report_customers": ("Customers who ordered, with their segment and buying habits", {
        "customer_key": "Customer: key into dim_customers; empty for sales without a known customer",
        "customer_number": "Customer code shared by the CRM and the ERP",
        "customer_name": "First and family name",
        "age": "Age in years at the load date",
        "age_group": "Age band of ten years, or n/a",
        "customer_segment": "VIP, Regular or New, by how long and how much the customer has bought",
        "recency": "Months from the last order to the load date",
        "total_orders": "Number of orders",
        "total_sales": "Value of everything ordered",
        "avg_order_value": "Mean value of an order",
        "avg_monthly_spend": "Mean value ordered in a month between the first and the last order",
        "quantity_sold": "Units ordered",
        "total_products": "Number of different products ordered",
        "last_order_date": "Date of the last order",
        "lifespan": "Months between the first and the last order",
    }),
    "report_products": ("Products that were sold, with their segment and sales", {
        "product_key": "Product: key into dim_products; empty for sales without a known product",
        "product_name": "Name of the product",
        "product_categories": "Broad group of the product",
        "subcategories": "Finer group within the category",
        "cost": "Base cost of one unit",
        "last_order_date": "Date of the last order",
        "recency_in_months": "Months from the last order to the load date",
        "product_segment": "High-Performer, Mid-Range or Low-Performer, by total sales",
        "lifespan": "Months between the first and the last order",
        "total_order": "Number of orders",
        "total_sales": "Value of all units sold",
        "total_quantity": "Units sold",
        "total_customers": "Number of different customers",
        "avg_selling_price": "Mean price paid for a unit",
        "avg_order_revenue": "Mean value sold in an order",
        "avg_monthly_revenue": "Mean value sold in a month between the first and the last order",
    }),
}
