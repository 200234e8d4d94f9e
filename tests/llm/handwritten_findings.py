"""Sample code, config and chat lines for secret scanning tests. All credentials are fake."""

# (line template, secret) pairs, where § is the placeholder for the secret.
LEAKS = [
    ("spring.datasource.password=§", "Wint3r!sC0ming"),
    ('const dbPassword = "§";', "m0nkeyBus1ness"),
    ("MYSQL_ROOT_PASSWORD: §", "r00tPa55w0rd"),
    ("redis://:§@cache.invalid:6379/0", "p8Hx2Lq0vB"),
    ("mongodb+srv://app:§@db.invalid/shop", "Zx81!kfQe"),
    ("curl -H 'Authorization: Bearer §' localhost", "9fJ2kLm4Qr7TxV1bN6cZ8wYd3Hs5"),
    ("Authorization: Basic §", "bWFkZTp1cC1mb3ItYS10ZXN0OTk="),
    ('{"apiKey": "§", "region": "eu"}', "7c1e94b05fd2483aa6e3b8d170c95f2e"),
    ("os.environ['SERVICE_TOKEN'] = '§'", "Qm4xT9vLp2Rk7Ws1Yz8Nc3Bd"),
    ("Server=db;User Id=sa;Password=§;Database=main", "Sup3r$ecure9"),
    ("smtp_pass = '§'", "blue-Falcon-77"),
    ('wifi passphrase: "§"', "purple monkey dishwasher"),
    ("hey, the password is § but change it", "Summer2031!"),
    ("mysql --user=root --password=§ shop", "t1g3rL1ly"),
    ("JWT_SECRET=§", "k3Jd8sLq0PzX7vBn2MwR5tYh"),
    ("$config['client_secret'] => '§',", "4f0b7e2d9a6c41c8b35e8d7a1f92c60b5e3d7a48"),
    ("GET /v1/items?api_key=§&page=2", "Hk29dLx0Qw83mZp7Vt5R"),
    ("//registry.invalid/:_authToken=§", "0d4c7b1e-52a9-4f36-9c08-e7b3a1d65f24"),
    ("aws_secret_access_key = §", "h7Tq/Lm2Xc9+Bv4Nz1Kd8Rw5Yp3Gs6Jf0AeUiOaQ"),
    ("export BOT=§", "xoxb-" + "40917253-Tg5Hn8Jk2Lm9Qw3Er6Ty1Ui"),
    (
        "remote: https://§@git.invalid/x.git",
        "ghp_" + "R4t7Y1u8I2o5P9a3S6d0F4g7H1j8K2l5Z9x3",
    ),
    ("  keystorePassword: '§'", "ch4ng3Th1s_n0w"),
    ('login(user="ada", pwd="§")', "l0v3lace#1815"),
    ("ADMIN_PASS=§", "qwerty2029"),
    ("X-Api-Key: §", "b81F3kd0ZpQ94mXv7LsT2wNc"),
    ("secret_key := `§`", "u8$Gk2!pXz@5Lm#9Qw"),
    ("Your temporary password is: §", "Kp7#vR2x"),
    ("session_token: §", "FwoGZXIvYXdzEJr7b3Qk9Lm2Xp5Vt8Ns1Hd4Gc6"),
    ('"password":"§"', "dragonfly"),
    (
        "PRIVATE_KEY=§",
        "5d2a8f61c04b97e3d8a15c7f20e6b94a3d71f8c52e09b6a47c3f1d85e92b60a7",
    ),
]

NON_SECRETS = [
    'password = os.environ["DB_PASSWORD"]',
    "password = request.form.password",
    'password: "{{ vault_db_password }}"',
    "DB_PASSWORD=${DB_PASSWORD}",
    "api_key = None",
    'api_key = "<YOUR_API_KEY>"',
    '"password": "Please enter your password"',
    "password_min_length: 12",
    "password: ********",
    "token = get_access_token(user)",
    'token_type: "Bearer"',
    'eos_token = "</s>"',
    "max_new_tokens=2048",
    'sort_key = "created_at"',
    "PRIMARY KEY (customer_id, order_no2)",
    'cache_key = "user:1234:profile"',
    "sorted(rows, key=lambda row: row.x2)",
    "secretName: frontend-tls-2031",
    "private_key_path = /etc/ssl/private/server2.pem",
    "auth_url: https://login.invalid/oauth2/v2/authorize",
    "authors: MariaK2020 and others",
    "The secret ingredient is patience.",
    "Press any key to continue.",
    "All 1384 tests passed in 12s",
    "Your password expires tomorrow",
    "Merge commit 3f9a1c07be52d8e46a0b7c13f5d29e8a64b1c0d7 into main",
    "request id 6b1f0c9e-3d47-4a82-b5e6-90c2d7f8a134 timed out",
    "class OAuth2AuthorizationCodeGrantFilter extends Base",
    "Use `password` or `token` to log in",
    "def login(self, password: str) -> bool:",
    "hotkey = Ctrl+Shift+F5",
    "passport: P4821937",
]
