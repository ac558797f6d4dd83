WITH fact AS (
    SELECT t.transaction_id, t.customer_id, t.store_id, t.product_id, t.employee_id, t.quantity,
           t.payment_method, t.created_at, t.inserted_at, p.price, p.category,
           p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
    FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
    WHERE t.created_at IS NOT NULL
),
rev AS (
    SELECT store_id, created_date AS date, product_id, CAST(SUM(total_amount) AS DOUBLE) AS revenue
    FROM fact GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY store_id, date
                                      ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
    FROM rev
)
SELECT store_id, date, rank, product_id, revenue FROM ranked WHERE rank <= 3
