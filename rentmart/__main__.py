from rentmart.cli import main

if __name__ == "__main__":
    main()
